"""Batch jobs, organized by domain.

A job is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that persist tables also take
`output_dir`. The logic lives in source-independent DataFrame transformations defined alongside each job.
Each domain's `sql` module provides equivalent DuckDB queries, which the tests use as a reference.
"""
