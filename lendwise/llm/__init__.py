"""Operators for preparing text corpora: filtering, deduplication, scoring, counting and packing."""
