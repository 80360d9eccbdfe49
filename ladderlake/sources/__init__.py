"""Table sources and sinks: Parquet, landed files, databases and exports."""
