"""Preparing text corpora for language-model training: quality and language
filters, near-duplicate joins, mixing, packing, token files and scoring."""
