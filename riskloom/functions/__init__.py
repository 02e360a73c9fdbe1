"""Helpers that build Spark expressions and column names without triggering a Spark job."""
