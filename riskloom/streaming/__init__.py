"""Streaming jobs that incrementally update features and scores.

Each job takes its input as a DataFrame and keeps its output and checkpoint in one ``Store``. When restarted on
the same store, it neither loses nor duplicates input. Features cover the full history, so late data is never dropped
and there are no watermarks.
"""
