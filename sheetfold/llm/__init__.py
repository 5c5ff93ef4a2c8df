"""Preparing text corpora for language-model training: tokens, quality, duplicates, packing."""
