"""Predefined queries, each taking a SparkSession and a directory of Parquet feeds.

Queries connect operators and jobs to their inputs using the default thresholds and periods. A query
that writes a table uses a new work folder on shared storage and returns the written data. To keep
the table permanently, run the same job with your own output path.

Queries that can be expressed in SQL have a DuckDB reference query of the same name alongside them.
The tests compare the results of the two implementations.
"""
