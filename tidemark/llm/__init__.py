"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to the landed tables. Nothing outside this package imports it.
"""
