"""End-to-end jobs. Each takes a Spark session and the folder holding the named
tables (``<folder>/<table>.parquet``), runs its chain of operators, stores what
the job stores under the session's shared checkpoint folder, and returns its
result as a DataFrame."""
