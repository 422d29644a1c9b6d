"""Structured Streaming variants of the layer builders and classifiers."""
