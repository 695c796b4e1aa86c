"""Preparation of language-model training data: quality, language, duplicates, mixing, tokens."""
