"""Batch jobs on the lending tables.

Each job takes a Spark session and the raw data directory and returns its main result. Jobs that also write tables,
models or reports accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is a DuckDB SQL reference implementation that the matching job module is tested against.
"""
