"""Operators that clean, score and tokenize text corpora for language-model training."""
