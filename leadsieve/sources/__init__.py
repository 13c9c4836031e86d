"""Readers and writers for raw tables, Parquet outputs, delimited text and databases."""
