"""Data quality checks on the sources. Each returns the issues found, for the data owners to fix."""
