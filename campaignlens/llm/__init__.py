"""Operators for preparing language-model training data with Spark.

Each module holds one operator over a table of documents (or conversations):
language identification, near-duplicate search, fingerprints, benchmark
decontamination, subword encoding, token-id files, length reports, scoring,
chat formatting, sharding, and the removal or measurement of repeated lines,
words and conversation beginnings.
"""
