"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that write tables use a new scratch directory and return the data read back from it.
Each query's ``*_SQL`` constant holds the equivalent DuckDB SQL; the tests compare the two
results.
"""
