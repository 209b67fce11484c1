"""Corpus operators for language-model training data: filtering, dedup, mixing, tokens."""
