"""Attaching stored engine specifications to inspection rows.

The mapping is a dimension keyed by lookup key. Labeling is a left equi-join on the key; the
join strategy is left to Spark: a mapping whose bytes are under ``spark.sql.autoBroadcastJoinThreshold``
is broadcast, a larger one is shuffled, and adaptive execution then splits the partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrich.defaults import ATTRIBUTES, MAPPING_COLUMNS
from vinrich.operators.keys import vin_column
from vinrich.functions.keys import vin_pattern


def quoted(name: str):
    """A column by its exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def reduce_mapping(mapping: DataFrame) -> DataFrame:
    """One row per key: the greatest (displacement_l, cylinders, horsepower, fuel_type).

    Tuples compare field by field as strings by code point, so the choice does not depend on
    row order. Partial aggregation keeps the shuffle to one row per key per task.
    """
    best = F.max(F.struct(*[F.col(a) for a in ATTRIBUTES])).alias("best")
    return mapping.groupBy("vin_pattern").agg(best).select("vin_pattern", *[F.col("best")[a].alias(a) for a in ATTRIBUTES])


def label(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left-join the mapping on each row's lookup key.

    Output columns: ``vin_pattern``, the input columns, then the four attributes. Attribute or
    key columns already present (a labeled table being relabeled) are replaced, never
    duplicated. Every mapping row with an equal key yields a row, so a key stored twice doubles
    its rows; reduce the mapping first to prevent that. Null keys never match.
    """
    base = df.drop(*[c for c in df.columns if c in MAPPING_COLUMNS and c != vin_column(df)])
    keyed = base.select(vin_pattern(quoted(vin_column(base))).alias("vin_pattern"), *[quoted(c) for c in base.columns])
    return keyed.join(mapping.select(*MAPPING_COLUMNS), "vin_pattern", "left")


def matched(labeled: DataFrame) -> DataFrame:
    """Labeled rows that found a mapping row; a blank ``cylinders`` ('') still counts."""
    return labeled.where(F.col("cylinders").isNotNull())


def match_count(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows of the labeled table and how many of them matched, without a row-level join.

    Facts are first reduced to one count per key (partial aggregation on the executors), then
    joined with the number of mapping rows per key. A key with m > 0 mapping rows contributes
    count x m labeled rows, all matched; other keys contribute their count, unmatched.
    """
    per_key = facts.groupBy(vin_pattern(vin_column(facts)).alias("vin_pattern")).agg(F.count(F.lit(1)).alias("n"))
    mult = mapping.groupBy("vin_pattern").agg(F.count(F.lit(1)).alias("m"))
    joined = per_key.join(mult, "vin_pattern", "left")
    m = F.coalesce(F.col("m"), F.lit(0))
    return joined.agg(
        F.coalesce(F.sum(F.col("n") * F.greatest(m, F.lit(1))), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("n") * m), F.lit(0)).cast("bigint").alias("n_matched"),
    )
