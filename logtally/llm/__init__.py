"""Preparation of training data: filtering, deduplication, mixing and packing of
documents, and search and deduplication of embedding vectors."""
