"""tablework: composable PySpark jobs for cleaning, exploring and analysing tables.

The package is organised by role:

* ``sources``   -- reading tables with declared schemas, CSV import/export,
  catalog tables, snapshots, views and versioned outputs in a shared folder.
* ``functions`` -- scalar Column helpers (safe percentages, date parsing,
  delimited parts, truncation, rounding, banding).
* ``operators`` -- reusable DataFrame -> DataFrame operators (latest version
  per key, date-blocked sequences, distributed ranking, gap filling,
  duplicate detection, profiling, correlation and regression).
* ``plans``     -- the end-to-end jobs of each domain: the epidemic panel,
  the model-vehicle shop, property sales and the film catalogue.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.

Every job is expressed with built-in Spark operators so Catalyst can push
filters and prune columns, and every group that may grow hot is split before
it reaches a single task.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
