"""Corpus preparation for language-model training: filtering, deduplication, mixing, tokenising, archives and search."""
