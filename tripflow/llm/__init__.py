"""Operators for preparing text as language-model training data.

Every module holds one operator over DataFrames and one job that applies it to
the tables of a data folder.  Nothing else in the package depends on this one.
"""
