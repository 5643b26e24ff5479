"""Corpus preprocessing for language model training: filtering, deduplication and tokenization."""
