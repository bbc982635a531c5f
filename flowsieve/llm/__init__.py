"""Operators that turn a raw text corpus into training data for language models.

Most take documents with the columns `doc_id` and `text`. The rest of the library does not depend on
this package.
"""
