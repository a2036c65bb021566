"""Readers for operational databases, CSV feeds, landed extracts and loaded staging tables."""
