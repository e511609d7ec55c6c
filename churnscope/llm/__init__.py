"""Operators that prepare text for training language models.

Each module is one operator over a table of documents (or web pages), with a
general interface, and beside it the query that applies it to a folder of
Parquet tables with production parameters.
"""
