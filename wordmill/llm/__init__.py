"""Preparation of language-model training data: filtering, deduplication, mixing and packing of documents."""
