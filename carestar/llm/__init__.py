"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator with a general interface and the query that applies
it to the tables of a folder. ``words`` and ``components`` are shared helpers.
"""
