"""Preparation of text and vectors for training language models.

One module per operator; ``lograft.llm.queries`` applies each to a folder of
the tables ``documents``, ``embeddings``, ``pages`` and ``labels``.
"""
