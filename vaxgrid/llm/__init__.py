"""Operators that prepare a text corpus for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames, with the query
that applies it to a stored corpus beside it. Nothing else in the library imports this
subpackage.
"""
