"""Preparation of language-model training data: filtering, duplicates, mixing, tokens, archives."""
