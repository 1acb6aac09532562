"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames: exact and
near duplicates, repeated lines, quality, personal data, benchmark overlap,
tokenisation and sharding.  ``jobs`` has an entry point for each of them that
reads its tables from a data folder.
"""
