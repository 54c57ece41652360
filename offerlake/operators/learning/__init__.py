"""Embedding, clustering and classifying offers."""
