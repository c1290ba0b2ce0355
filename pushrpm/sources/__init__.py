"""Reading the feeds: declared schemas, Parquet and JDBC sources, and sinks."""
