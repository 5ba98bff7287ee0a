"""Sources and sinks: the paged API, bronze JSON files and the Parquet layers."""
