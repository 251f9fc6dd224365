"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames. ``queries`` applies them to the
``documents``, ``embeddings``, ``pages`` and ``labels`` tables of a folder.
"""
