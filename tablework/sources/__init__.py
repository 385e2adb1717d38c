"""Sources and sinks: declared-schema reads, CSV, catalog objects and versioned tables."""
