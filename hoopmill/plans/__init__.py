"""Named queries: each takes a session and the folder of input tables, and returns a DataFrame.

A query that stores something also takes an ``output_dir``, and uses a new folder in the cluster's
shared checkpoint folder without one. Where SQL can state a result, a ``*_SQL`` constant beside
the query states it a second time in DuckDB's dialect, and the tests compare the two.
"""
