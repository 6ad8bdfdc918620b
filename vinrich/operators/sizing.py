"""Fast sizing of a lookup run and of join skew.

Each estimate reads the inspections once and shuffles only per-key partial results, never
lines: distinct counts use HyperLogLog++ sketches merged across tasks, and the per-key
statistics start from a partial aggregation that leaves at most one row per key per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrich.functions.keys import is_valid_key, vin_pattern
from vinrich.operators.keys import vin_column
from vinrich.operators.profiling import key_line_counts

HLL_RSD = 0.01  # relative standard deviation of the sketches; 5% is five deviations away


def approx_distinct(raw: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Estimated distinct valid keys and distinct non-null VINs, from mergeable sketches."""
    v = F.col(vin_column(raw))
    key = vin_pattern(v)
    return raw.agg(
        F.approx_count_distinct(F.when(is_valid_key(key), key), rsd).cast("double").alias("est_patterns"),
        F.approx_count_distinct(v, rsd).cast("double").alias("est_vins"),
    )


def heavy_hitters(raw: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Valid keys holding at least ``threshold`` of all lines, with their share.

    Per-key counts come from partial aggregation, so the shares are exact at the cost of one
    small shuffle of at most (tasks x keys) rows; exact shares meet any approximation bound.
    """
    counts = key_line_counts(raw)
    total = raw.select(F.count(F.lit(1))).scalar()
    share = F.col("n_rows") / total
    return counts.where(share >= threshold).select("vin_pattern", share.alias("est_share"))


def match_rate(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Share of lines whose key has a mapping row, from per-key counts joined to the keys."""
    per_key = raw.groupBy(vin_pattern(vin_column(raw)).alias("vin_pattern")).agg(F.count(F.lit(1)).alias("n"))
    known = mapping.select("vin_pattern").distinct().withColumn("known", F.lit(1))
    joined = per_key.join(known, "vin_pattern", "left")
    return joined.agg(
        (F.sum(F.when(F.col("known") == 1, F.col("n")).otherwise(0)) / F.sum("n")).alias("est_match_rate")
    )


def size_quantiles(raw: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Lines-per-key at the given quantiles (rank error <= 1/accuracy) plus the exact maximum."""
    counts = key_line_counts(raw)
    stats = counts.agg(
        F.percentile_approx("n_rows", list(qs), accuracy).alias("p"),
        F.max("n_rows").alias("mx"),
    )
    pairs = [F.struct(F.lit(q).cast("double").alias("q"), F.col("p")[i].alias("value")) for i, q in enumerate(qs)]
    pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("value")))
    return stats.select(F.explode(F.array(*pairs)).alias("r")).select(
        F.col("r.q").alias("q"), F.col("r.value").cast("bigint").alias("value")
    )
