"""Table storage backends: Parquet directories, the Spark catalog and relational databases."""
