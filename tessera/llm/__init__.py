"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, at its end, the
job that applies the operator to stored tables.  All of them accept null ids
and texts, empty tables and extra columns; what becomes of odd rows is stated
in each operator's docstring.
"""
