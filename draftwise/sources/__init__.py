"""Readers and writers: Parquet tables, semicolon CSV, JSON documents."""
