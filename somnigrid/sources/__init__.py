"""Readers for study data: raw Parquet tables, a directory tree of vendor CSV exports, and CSV device tables."""
