"""Preparation of text corpora for language-model training: filtering, deduplication, mixing, packing and search.

Nothing else in the library depends on this subpackage. Documents are DataFrames with ``doc_id`` and ``text`` columns.
"""
