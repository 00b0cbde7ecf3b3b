"""Sources and sinks: Parquet folders, CSV, JDBC, the dated lake and the catalog."""
