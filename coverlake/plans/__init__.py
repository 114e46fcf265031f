"""Batch jobs.

Each job is a function that takes a SparkSession and a source location and returns a DataFrame.
Jobs that write tables also take an ``output`` location. The ``duckdb_sql`` module next to each
group of jobs provides a reference implementation in DuckDB SQL, and the tests compare the results.
"""
