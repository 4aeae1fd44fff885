"""Preparing text corpora for language models: filtering, deduplication, formatting and archiving.

Each module holds one operator, which takes and returns DataFrames; ``queries`` applies them to the
tables of a data folder. Nothing outside this package depends on it.
"""
