"""Corpus preparation for language-model training: quality, duplicates, leaks, secrets, tokens, chat."""
