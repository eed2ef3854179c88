"""Operators that prepare a text corpus for training language models.

They work on *documents*: a DataFrame with an integer ``doc_id``, a ``text`` column and any other columns.
Nothing else in the library depends on this package.
"""
