"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a DataFrame interface; ``corpus_queries``
applies them to whole tables.  Nothing outside this package imports it.
"""
