"""Operators that prepare text corpora for training language models.

Each module holds one operator. It takes and returns DataFrames; its job of
``(spark, base)`` runs it over the ``documents`` table below ``base``. A
document is a row with ``doc_id`` and ``text``; other columns are never read
unless an operator says so, so their names cannot clash. A missing text counts
as an empty one.
"""
