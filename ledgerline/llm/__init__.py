"""Preparing text corpora for model training: cleaning, matching, scoring, encoding, search."""
