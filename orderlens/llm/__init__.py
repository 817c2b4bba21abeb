"""Preparing text corpora for language-model training.

Each module is one operator over a table of documents (`doc_id`, `text`, ...):
class-based n-gram scoring, exact and near duplicates, fingerprints, mixing to
target weights, secret scans, language identification, tokenizing, token
counts and sharding. `jobs` applies them to a folder of tables.
"""
