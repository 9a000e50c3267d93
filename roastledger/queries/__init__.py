"""Built-in reports. Each takes `(spark, folder, settings)` and returns a DataFrame.

The folder contains the inputs as Parquet or CSV. `sql/` provides independent DuckDB SQL reference
implementations for testing the exact reports.
"""
