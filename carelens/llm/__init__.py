"""Preparing text corpora for language-model training: deduplication, quality, language, secrets, packing."""
