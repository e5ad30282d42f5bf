"""Corpus preparation for language-model training: search, extraction, filters, dedup, mixing.

Every operator takes and returns DataFrames; ``jobs`` binds them to the
tables of a folder. Nothing outside this subpackage imports it.
"""
