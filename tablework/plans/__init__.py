"""End-to-end jobs, one module per domain.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the raw
tables, reads what it needs with declared schemas and returns a lazy
DataFrame. The DataFrame-level building blocks (``*_of`` functions) take and
return DataFrames so they compose with ``DataFrame.transform``.
"""
