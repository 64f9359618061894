"""Standard reports. Each reads Parquet or raw CSV and writes one file per run."""
