"""Jobs that load sources into staging, and staging tables or landed extracts into the star schema."""
