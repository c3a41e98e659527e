"""Entry points for running every job and report on an extract: a folder with one Parquet dataset per table.

Each query takes `(spark, data_dir)` and returns a DataFrame. Jobs run in a trial deployment
in the shared scratch folder, so they can be tested without affecting production tables.
Most queries have an equivalent DuckDB SQL query that the tests use as a reference.
"""
