"""Operators for large text corpora: cleaning, matching, tokenizing and packing documents for model training."""
