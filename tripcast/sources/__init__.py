"""Readers and writers at the edges of the jobs: Parquet, JSON records, JDBC and the prediction log."""
