"""Predefined queries: functions that take a SparkSession and a data folder and return a DataFrame.

A query that wraps a job runs the full job in a temporary workspace seeded from the data folder,
so the folder itself is never modified. Where a result can be expressed in DuckDB SQL, the
reference SQL is in a companion `*_sql` module, and the tests compare the two.
"""
