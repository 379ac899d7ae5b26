"""Reading and writing: Parquet tables, landing CSV files, JSON reports."""
