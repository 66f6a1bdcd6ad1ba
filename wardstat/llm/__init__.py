"""Operators for preparing language-model training data: deduplication, scoring, mixing, tokens."""
