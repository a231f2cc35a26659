"""Corpus preparation for language-model training: tokens, filters, near-duplicates, packing, sharding."""
