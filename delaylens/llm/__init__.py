"""Preparation of text and vector corpora for training language models.

Cleaning, de-duplication, mixing, packing and sharding of documents, and
nearest-neighbour search over embeddings.  Each module holds one operator
on DataFrames; ``queries`` applies them to a folder of tables.
"""
