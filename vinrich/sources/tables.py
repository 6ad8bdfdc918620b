"""Readers for the stored tables of the enrichment flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table: ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Landed inspection lines with their landing metadata (source_file, landed_at)."""
    return read_table(spark, folder, "inspection_raw")


def engine_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The stored five-column engine mapping, as an earlier lookup run left it."""
    return read_table(spark, folder, "engine_mapping")


def decoder_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Offline copy of what the decode service knows, one row per decoded trim."""
    return read_table(spark, folder, "decoder_catalog")


def lookup_log(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded requests to the decode service and their raw responses."""
    return read_table(spark, folder, "lookup_log")


def lookup_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches that each lookup run planned, sent or not."""
    return read_table(spark, folder, "lookup_batches")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of landed inspection files."""
    return read_table(spark, folder, "landed_files")
