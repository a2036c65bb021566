"""Storage layer: catalog namespaces of Parquet tables, and shared scratch space."""
