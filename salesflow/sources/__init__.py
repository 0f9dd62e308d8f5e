"""Sources and sinks: Parquet tables, wide export lines, workbooks and CSV files."""
