"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
further columns) and returns a DataFrame.
"""
