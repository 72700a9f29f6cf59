"""Operators that prepare text, web pages, conversations and embeddings as training data.

This subpackage depends on the library's shared helpers; nothing else in the library imports it.
``pacegrid.llm.jobs`` applies each operator to a directory of Parquet tables.
"""
