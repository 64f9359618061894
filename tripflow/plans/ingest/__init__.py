"""Ingest raw CSV files into typed Parquet tables: inspect, convert, quarantine, load incrementally."""
