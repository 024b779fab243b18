"""Operators that clean, score, deduplicate, tokenize and pack text corpora for training language models."""
