"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; ``queries`` applies them to the corpus
tables. Nothing outside this package imports it.
"""
