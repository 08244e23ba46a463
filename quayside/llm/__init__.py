"""Preparation of text corpora and embeddings for model training: dedup, filters, tagging, tokens, packing."""
