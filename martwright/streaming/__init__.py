"""Structured Streaming jobs that update tables incrementally, handling out-of-order and arbitrarily late data."""
