"""Predefined queries over a snapshot. Each takes ``(spark, snapshot directory)`` and returns a DataFrame.

They only wire tables to the library's jobs. Job output is written to a new database in the scratch directory. Each
module has a matching ``*_sql`` module with the equivalent DuckDB SQL, and the tests compare their results.
"""
