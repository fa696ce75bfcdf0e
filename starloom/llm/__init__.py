"""Operators for preparing large text corpora: filtering, near-duplicates, scoring, tokenising,
sanitising, mixing and sharding documents, and searching vectors."""
