"""Readers and writers for raw CSV files and for Parquet, catalog and JDBC tables."""
