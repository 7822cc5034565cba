"""Predefined queries. Each takes a SparkSession and a directory containing the standard tables.

Queries that run a job write its output to a scratch directory and read the result back from there.
Streaming queries process all available input and return the final state. If a result can be
expressed in SQL, a constant ending in `_SQL` after the query holds the DuckDB equivalent, and the
tests compare the two.
"""
