"""Whole jobs.  Each takes a SparkSession and the folder holding the input
tables (``<data_dir>/<table>.parquet``) and returns its result DataFrame.
Jobs that maintain tables take a ``store`` folder; without one they use a
fresh folder below the session's checkpoint folder."""
