"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and, at its end, the named query that applies it to the
``documents`` or ``conversations`` table below a folder. Nothing outside this package imports it.
"""
