"""Film credits: the cumulative actors table, its SCD Type 2 history, corrections and reports."""
