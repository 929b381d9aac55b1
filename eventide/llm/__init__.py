"""Preparing text corpora for language-model training.

Operators take and return DataFrames; ``queries`` applies each of them to the
tables of a data folder. Nothing else in the library depends on this package.
"""
