"""Operators that turn a text corpus into training data for language models.

Each module holds one operator with a general interface; ``jobs`` applies them to the
tables of a data folder.  Texts are read whole; a null text counts as an empty one.
"""
