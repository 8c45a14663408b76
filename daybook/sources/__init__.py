"""Data sources and sinks: Parquet directories, the report service and the warehouse."""
