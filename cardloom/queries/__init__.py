"""Predefined queries that run the jobs and reports, as functions of (spark, data_dir).

The data directory is read-only: queries that write use copies in the scratch directory. Each
`*_sql` module defines the equivalent DuckDB SQL, which the tests use as a reference.
"""
