"""Operators that clean and pack text corpora for language-model training."""
