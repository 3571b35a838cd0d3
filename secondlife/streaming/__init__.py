"""Structured Streaming versions of the sales, intake, checkout and appraisal jobs.

Every stream reads Parquet files as they land in a source folder, keeps its progress in
a checkpoint folder, and writes each micro-batch's result to its own epoch folder with
overwrite semantics, so a batch replayed after a failure rewrites the same output: a
stop and restart loses and repeats nothing.
"""
