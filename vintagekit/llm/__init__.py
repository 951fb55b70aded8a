"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function over DataFrames with its own general
interface, and a ``*_job(spark, tables_dir)`` function that applies it to a stored
table and returns one row per document, page, vector or piece.
"""
