"""Operators that clean, filter and pack documents for language-model training."""
