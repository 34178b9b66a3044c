"""Structured Streaming folds over the event tables."""
