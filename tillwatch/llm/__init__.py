"""Corpus preparation for language model training: filtering, deduplication and tokenization."""
