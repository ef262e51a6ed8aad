"""Corpus preprocessing for LLM training: extract, score, deduplicate, decontaminate and pack.

Each document is a row with an integer `doc_id` and a `text` column. The rest of the library does not
depend on this subpackage.
"""
