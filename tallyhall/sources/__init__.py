"""I/O for exports and results: Parquet tables, CSV files and output folders."""
