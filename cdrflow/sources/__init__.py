"""Sources and sinks: Parquet tables, the cleaned store, bus messages, CSV, console."""
