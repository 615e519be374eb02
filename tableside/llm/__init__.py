"""Operators that prepare text corpora, page crawls and embeddings for model training."""
