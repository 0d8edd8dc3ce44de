"""Box score deduplication and reports on the impact of duplicate loads."""
