"""Entry points for running each report and job on a directory of Parquet tables.

A plan is a function of ``(spark, data_dir)`` that returns a DataFrame. It never modifies
``data_dir``: a job that writes output gets a new path in the session's shared scratch directory.
Reports on the star schema also accept a warehouse location as ``data_dir``.

Each module has a ``*_sql.py`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""
