"""Readers: Parquet tables, CSV files, saved JSON pages, the source database and the monitoring service."""
