"""Readers and writers: Parquet tables, header files, raw data lines, CSV and models."""
