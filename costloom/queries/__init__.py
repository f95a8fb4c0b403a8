"""Predefined queries: functions that take a SparkSession and a location and return a DataFrame.

A query that wraps a job runs it against a scratch store in the shared folder and reads the result from
there, so it never modifies the source tables.

Each module has a companion `*_sql` module with reference implementations in plain DuckDB SQL, which are not
optimized for scale. The tests compare the results of the two.
"""
