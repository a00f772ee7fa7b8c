"""Operators that turn raw documents into training data.

Every operator is a function over DataFrames; ``queries`` applies each of
them to a table folder. Nothing else in the library imports this package.
"""
