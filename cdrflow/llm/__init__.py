"""Operators that prepare text for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text``; any other
columns are ignored) and runs as Spark jobs over all of it.
"""
