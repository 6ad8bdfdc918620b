"""Readers and writers: stored tables, landed CSV, Parquet sinks, mapping store, loaders."""
