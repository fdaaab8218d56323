"""Operators that prepare large text, vector and web-page corpora for model training."""
