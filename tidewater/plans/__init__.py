"""Ready-made jobs.  Each job function takes a SparkSession and the folder holding the
input tables (``<folder>/<table>.parquet``) plus parameters, and returns a DataFrame.
SQL for DuckDB that states the result, where SQL can, sits beside each job as a
module-level constant."""
