"""Preparing text corpora and embeddings for language-model training.

Every module holds one operation over a table of documents (or vectors):
classifying quality, removing repeated lines and long repeated passages,
finding near copies, benchmark leaks and secrets, encoding text, packing token
ids, sharding, and searching vectors.  ``queries`` names the jobs over a folder
of tables.
"""
