"""Prepare text corpora for language model training: filtering, deduplication, redaction and packing.

Each module implements one DataFrame operator; `jobs` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
