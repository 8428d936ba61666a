"""Operators for preparing language-model training data.

Each module holds one operator on Spark DataFrames; ``queries`` applies them to the
tables of a folder. Nothing outside this subpackage depends on it.
"""
