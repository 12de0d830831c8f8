"""Sources and sinks: Parquet lake folders, CSV exports, the catalog API, JDBC and quarantine."""
