"""Entry points for every job and report, each with the signature ``(spark, data)``.

``data`` is either a folder containing the input tables as ``NAME.parquet`` or a ``Tables`` instance
with a location for each table. Queries that write use a new folder under the shared scratch root
and return the output read back from it, so their inputs are never modified.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding query module.
The SQL is written for clarity, not speed, and the tests compare the query results against it.
"""
