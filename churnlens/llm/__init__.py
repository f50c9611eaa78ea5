"""Operators that prepare text, vectors and web archives for model training.

Every operator takes DataFrames and returns a DataFrame; `queries` applies each
of them to the tables of a source folder.
"""
