"""Operators that prepare a text corpus for training language models.

They take documents as a DataFrame with ``doc_id`` (bigint) and ``text`` (string). Other columns
may have any name: an operator ignores them, or passes them through if it returns documents.
Nothing else in the library depends on this package.
"""
