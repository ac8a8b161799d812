"""Prepare text corpora for language model training: deduplication, filtering, profiling and data mixing."""
