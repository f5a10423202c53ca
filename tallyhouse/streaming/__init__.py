"""Structured Streaming jobs that update tables incrementally and handle out-of-order data."""
