"""Operators that prepare text corpora for training language models.

Every operator is a module with functions over DataFrames; `queries` applies
each of them to a folder of input tables.
"""
