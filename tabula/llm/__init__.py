"""Operators for preparing web-scale text corpora: extraction, cleaning, deduplication, mixing, sharding."""
