"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take documents with the columns ``doc_id`` (an integer) and ``text``. Nothing else in the
library depends on this subpackage.
"""
