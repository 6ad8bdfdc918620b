"""Key discovery: distinct VINs and patterns, capped selections, tokens and request payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinrich.defaults import BATCH_SIZE, LOOKUP_CAP, MODEL_YEAR
from vinrich.functions.keys import is_valid_key, key_hash_order, lookup_token, vin_pattern
from vinrich.operators.ordering import first_n_ranked, global_row_number


def vin_column(df: DataFrame) -> str:
    """Name of the VIN column: ``VIN`` when a column has exactly that name, else ``vin``."""
    return "VIN" if "VIN" in df.columns else "vin"


def with_pattern(df: DataFrame, name: str = "vin_pattern") -> DataFrame:
    """Add the lookup key of each row as ``name``."""
    return df.withColumn(name, vin_pattern(vin_column(df)))


def distinct_vins(df: DataFrame) -> DataFrame:
    """Distinct VIN values, compared exactly; null is one value."""
    v = vin_column(df)
    return df.select(F.col(v).alias("vin")).distinct()


def distinct_patterns(df: DataFrame) -> DataFrame:
    """Distinct lookup keys, including null, empty and malformed ones.

    Keys are formed before the distinct, so map-side partial aggregation collapses each task's
    rows to at most one row per key before anything is shuffled.
    """
    return df.select(vin_pattern(vin_column(df)).alias("vin_pattern")).distinct()


def valid_patterns(df: DataFrame) -> DataFrame:
    """Distinct nine-character keys, the only ones that can be looked up."""
    keys = df.select(vin_pattern(vin_column(df)).alias("vin_pattern"))
    return keys.where(is_valid_key("vin_pattern")).distinct()


def cap_patterns(keys: DataFrame, limit: int | None = LOOKUP_CAP) -> DataFrame:
    """The first ``limit`` keys in md5-then-key order with their rank; all keys for None or 0.

    ``keys`` holds distinct valid keys in ``vin_pattern``. The result is the same for any
    input order or partitioning.
    """
    order = [key_hash_order("vin_pattern"), F.col("vin_pattern")]
    return first_n_ranked(keys.select("vin_pattern"), order, limit).select("vin_pattern", "rank")


def tokens(keys: DataFrame, model_year: str = MODEL_YEAR) -> DataFrame:
    """Service token of each key (``1AB2C3D4K`` gives ``1AB2C3D4*K,2024``)."""
    return keys.select("vin_pattern", lookup_token("vin_pattern", model_year).alias("token"))


def batch_payloads(
    keys: DataFrame, size: int = BATCH_SIZE, buckets: int = 1, model_year: str = MODEL_YEAR,
) -> DataFrame:
    """Group distinct keys into request payloads of at most ``size`` tokens.

    With one bucket the keys are numbered in code-point order across the whole cluster and cut
    into consecutive batches, giving exactly ceil(keys / size) requests. With more buckets each
    key goes to bucket ``pmod(xxhash64(key), buckets)`` and is numbered only within it, which
    avoids the global numbering at the cost of at most one short batch per bucket. Each batch
    holds at most ``size`` rows, so collecting its tokens is bounded.
    """
    k = keys.select("vin_pattern")
    if buckets <= 1:
        numbered = global_row_number(k, [F.col("vin_pattern")], "pos")
        batch_id = F.floor((F.col("pos") - 1) / size)
    else:
        bucket = F.pmod(F.xxhash64("vin_pattern"), F.lit(buckets))
        numbered = k.withColumn("bucket", bucket).withColumn(
            "pos", F.row_number().over(Window.partitionBy("bucket").orderBy("vin_pattern"))
        )
        batch_id = F.floor((F.col("pos") - 1) / size) * buckets + F.col("bucket")
    pairs = numbered.select(
        batch_id.cast("bigint").alias("batch_id"),
        F.struct(F.col("vin_pattern").alias("k"), lookup_token("vin_pattern", model_year).alias("t")).alias("kt"),
    )
    return pairs.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_keys"),
        F.array_join(F.transform(F.sort_array(F.collect_list("kt")), lambda x: x["t"]), ";").alias("payload"),
    )
