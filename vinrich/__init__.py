"""Spark-native cleaning and engine-specification enrichment of vehicle inspection records.

The package turns landed inspection CSV files into compact Parquet, reduces each VIN to a
9-character lookup key, looks the distinct keys up in a decode service in bounded batches on
the executors, joins the answers back to every inspection row and reports on each stage.
Every function takes and returns Spark DataFrames or Columns; the caller owns the session.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
