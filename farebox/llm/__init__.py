"""Operators for preparing large text corpora: filtering, deduplication, mixing, packing and export."""
