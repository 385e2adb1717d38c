"""Structured Streaming versions of the incremental jobs.

Every stream reads delivered Parquet files with a declared schema, one file
per trigger so rows arrive in file order, and keeps its progress in a
checkpoint folder below the shared root. Rows go through Spark's file sink,
which stores each one once across restarts; where a later row replaces an
earlier one, the current version is picked when the stored rows are read.
"""
