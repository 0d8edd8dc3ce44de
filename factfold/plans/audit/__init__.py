"""Pre-load data quality checks on raw tables: constraint violations, key skew and late data."""
