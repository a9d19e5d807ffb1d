"""Operators for building text training corpora: deduplication, filtering, tokenising, archiving, sharding."""
