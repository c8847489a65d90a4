"""Preparing text corpora for language models.

Every module is one job over a ``documents`` or ``embeddings`` table: packing,
scoring, searching, secret scans, source mixing, quality classification and
three kinds of deduplication.  ``queries`` applies each job to a folder of tables.
"""
