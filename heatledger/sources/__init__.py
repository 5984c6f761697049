"""Readers and writers: Parquet tables, CSV zones, JDBC tables and message topics."""
