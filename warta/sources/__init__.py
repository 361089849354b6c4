"""Sources and sinks: Parquet tables, CSV import and export, the article store."""
