"""Streaming and incremental loaders for the silver sales table."""
