"""Operators preparing text corpora for language-model training."""
