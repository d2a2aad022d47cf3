"""Sources and sinks: Parquet tables, delivered CSV lines, JDBC, gold storage."""
