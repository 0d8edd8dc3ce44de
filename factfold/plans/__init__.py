"""Batch jobs, grouped by domain.

A job is a function that takes ``(spark, data_dir)``, reads input tables from ``data_dir`` and
returns a DataFrame. Jobs that write tables also take a ``location``, which defaults to a new
directory in the shared scratch space. The load steps they call take DataFrames and, where needed,
a period, and can be scheduled independently. Each domain's ``sql`` module defines the equivalent
queries in DuckDB SQL.
"""
