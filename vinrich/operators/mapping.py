"""Health checks of the stored mapping: repeated keys and drift against the service catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrich.defaults import ATTRIBUTES, CATALOG_FIELDS
from vinrich.operators.labeling import reduce_mapping


def mapping_duplicates(mapping: DataFrame) -> DataFrame:
    """Keys stored more than once, with their row count and number of distinct tuples."""
    return (
        mapping.groupBy("vin_pattern")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct(*[F.col(a) for a in ATTRIBUTES])).alias("n_tuples"),
        )
        .where(F.col("n_rows") > 1)
    )


def catalog_as_mapping(catalog: DataFrame) -> DataFrame:
    """Catalog rows in the mapping's five-column form, null attributes read as ''."""
    return catalog.select(
        "vin_pattern", *[F.coalesce(F.col(src), F.lit("")).alias(dst) for dst, src in CATALOG_FIELDS.items()]
    )


def catalog_drift(mapping: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per key in either table: same, changed, retired (mapping only) or new (catalog only).

    Both sides are first reduced to one tuple per key; ``changed_fields`` lists the differing
    attributes of changed keys in attribute order and is empty otherwise.
    """
    stored = reduce_mapping(mapping).select("vin_pattern", F.struct(*ATTRIBUTES).alias("s"))
    current = reduce_mapping(catalog_as_mapping(catalog)).select("vin_pattern", F.struct(*ATTRIBUTES).alias("c"))
    both = stored.join(current, "vin_pattern", "full_outer")
    status = (
        F.when(F.col("c").isNull(), "retired")
        .when(F.col("s").isNull(), "new")
        .when(F.col("s") == F.col("c"), "same")
        .otherwise("changed")
    )
    diffs = F.filter(
        F.array(*[F.when(F.col("s")[a] != F.col("c")[a], F.lit(a)) for a in ATTRIBUTES]), lambda x: x.isNotNull()
    )
    return both.select(
        "vin_pattern",
        status.alias("status"),
        F.when(status == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )
