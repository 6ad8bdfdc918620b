"""Estimates that size a lookup run and show join skew before it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinrich.operators import sizing
from vinrich.sources.tables import engine_mapping, inspections


def approx_distinct_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct valid keys and distinct VINs."""
    return sizing.approx_distinct(inspections(spark, folder))


def heavy_hitter_patterns(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """Keys that each carry at least ``threshold`` of all lines."""
    return sizing.heavy_hitters(inspections(spark, folder), threshold)


def approx_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of lines the stored mapping covers, without a line-level join."""
    return sizing.match_rate(inspections(spark, folder), engine_mapping(spark, folder))


def pattern_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of lines per valid key at 0.5, 0.9, 0.99 and the maximum."""
    return sizing.size_quantiles(inspections(spark, folder))
