"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with its own parameters.
``jobs`` applies them to the stored tables. Nothing else in the library imports this subpackage.
"""
