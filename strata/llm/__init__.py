"""Preparing text corpora for training: sharding, filtering, deduplication,
extraction, scoring, mixing and packing of documents."""
