"""Readers and writers: landed tables, CSV exports, bronze landing and silver sinks."""
