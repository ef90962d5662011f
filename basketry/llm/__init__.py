"""Preparation of text corpora for language-model training: duplicate
removal, extraction, filtering, mixing and packing."""
