"""Readers: Parquet tables, message streams, CSV area lists and JDBC tables."""
