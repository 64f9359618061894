"""Batch jobs. Each module exposes its job in up to three forms:

- a transformation from DataFrames to a DataFrame, which holds the logic and takes the parameters;
- ``run_<job>(spark, <source paths>, <output>, ...)``, the entry point that reads and writes files;
- ``<job>(spark, data_dir)``, which runs the job with default parameters on the tables of one data folder.
  Any output files go to a scratch folder.

A ``<job>.sql`` file is an independent DuckDB implementation of the same job; see ``tripflow.crosscheck``.
"""
