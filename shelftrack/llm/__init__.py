"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own interface; ``jobs`` binds them to
the tables of a data folder. Nothing else in the library depends on this
subpackage.
"""
