"""Data curation: deduplication, version history, URL normalization and corrupt file recovery."""
