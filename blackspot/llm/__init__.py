"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator over DataFrames; :mod:`blackspot.llm.queries`
applies them to the tables of a data folder.
"""
