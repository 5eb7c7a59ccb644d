"""Input readers, raw data parsers, and table and CSV storage."""
