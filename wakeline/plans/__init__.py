"""Predefined jobs over a data directory containing the tables in `wakeline.schemas.TABLES`.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs never modify the data directory:
a job that writes output uses its own target under the cluster's checkpoint directory.

Each module's `_sql` counterpart defines the equivalent DuckDB queries, which the tests use as
reference results.
"""
