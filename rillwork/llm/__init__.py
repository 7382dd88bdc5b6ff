"""Preparation of text corpora for language-model training: filter, deduplicate, redact, pack."""
