"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated as an empty string.
"""
