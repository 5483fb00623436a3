"""Runnable jobs. Each takes a SparkSession and ``root``, the folder that holds the landed tables as
``<root>/<table>.parquet``, and returns its result as a DataFrame."""
