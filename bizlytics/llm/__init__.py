"""Operators that prepare a text corpus for training language models.

Every operator is a function from DataFrames to a DataFrame with parameters for its limits;
``queries`` wraps them to read the standard tables from a data folder.
"""
