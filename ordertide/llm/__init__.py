"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables and derives digests of what they return.
"""
