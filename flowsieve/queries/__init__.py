"""Predefined jobs over a data folder of flow tables, each a function of `(spark, data_dir)`.

Any output is written to a new path in the session's shared folder. Each module has a companion
`_sql` module with DuckDB reference queries that independently verify its deterministic results.
"""
