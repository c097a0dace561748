"""Scans and sinks: Parquet tables, CSV, preamble text files, page folders."""
