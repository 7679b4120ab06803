"""Operators for preparing text corpora: deduplication, tokens, search and more."""
