"""Built-in jobs that run on a hospital data directory.

Each job takes a SparkSession and the directory path and returns a DataFrame. Jobs that write output or read the
target also take an ``output_dir``; see ``rowferry.hospital.dataset.open_hospital``. The ``sql`` directory contains
equivalent DuckDB queries, which the tests use as the reference for each job's results.
"""
