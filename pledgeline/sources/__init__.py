"""Readers for the dialer, the order database and the sheet: Parquet, JDBC, CSV and SQL."""
