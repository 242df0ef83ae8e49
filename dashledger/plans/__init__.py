"""Named queries over a directory of input tables, each a function taking ``(spark, data_dir)``.

Queries that wrap a job run the real job against a new table in the scratch directory and return the stored
output; the input directory is never modified. Each ``*_sql`` module defines the expected results of its
sibling module in DuckDB SQL, and the tests compare the two.
"""
