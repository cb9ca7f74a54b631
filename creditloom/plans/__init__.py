"""Predefined queries over a directory of ``<table>.parquet`` tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output to a new directory under ``spark.checkpoint.dir``; call the job directly to set the output
path. The ``*_sql`` modules provide equivalent DuckDB SQL that the tests use as a reference.
"""
