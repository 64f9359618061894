"""Incremental table updates and read-optimized storage layouts."""
