"""Job entry points. Each takes a SparkSession, data directory and optional config, and returns a DataFrame."""
