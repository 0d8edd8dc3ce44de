"""Online matches: CSV ingestion, bucketed joins, rankings, reports and file layouts."""
