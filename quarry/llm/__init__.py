"""Operators for preparing language-model training data: search, filtering, deduplication,
mixing, archives and sharding over tables of documents, pages and vectors."""
