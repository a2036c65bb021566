"""Staging and warehouse table definitions: columns, keys and constraints."""
