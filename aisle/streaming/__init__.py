"""Structured Streaming loads of the point-of-sale landing feed."""
