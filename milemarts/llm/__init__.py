"""Operators that prepare text corpora for language-model training.

Each module holds one operator that works on DataFrames of documents, pages,
conversations or vectors, plus ``jobs`` with ready-to-run jobs over a folder
of input tables.
"""
