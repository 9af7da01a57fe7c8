"""Predefined queries over a directory of register tables. Each is a function ``(spark, data_dir) -> DataFrame``.

They apply the generic operators and jobs to the tables described in ``register``. Queries that write output also
take an ``output_dir``, which defaults to a scratch directory that exists for the lifetime of the application.
Constants ending in ``_SQL`` are reference queries in DuckDB's dialect, which the tests compare results against.
"""
