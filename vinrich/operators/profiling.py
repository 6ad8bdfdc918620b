"""Profiles, previews and skew reports over inspections and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrich.defaults import ATTRIBUTES, PREVIEW_ROWS
from vinrich.functions.keys import FIRST_CODE_YEAR, YEAR_CYCLE, is_valid_key, simple_upper, vin_pattern, year_code_offset
from vinrich.functions.time import utc_month
from vinrich.operators.keys import vin_column
from vinrich.operators.labeling import label, matched
from vinrich.operators.ordering import first_n_ranked


def _total_rows(df: DataFrame):
    """Row count of ``df`` as a scalar subquery (one extra aggregate, no join)."""
    return df.select(F.count(F.lit(1))).scalar()


def dataset_profile(df: DataFrame) -> DataFrame:
    """One row: row count, column count and column names sorted by code point."""
    names = sorted(df.columns)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(names)).cast("int").alias("n_columns"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
    )


def preview(df: DataFrame, n: int = PREVIEW_ROWS, order: str | list[str] | None = None) -> DataFrame:
    """``n`` rows, the first ``n`` in ``order`` when given (Spark's top-k, no full sort)."""
    if order:
        cols = [order] if isinstance(order, str) else list(order)
        return df.orderBy(*cols).limit(n)
    return df.limit(n)


def preview_matched(labeled: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` matched rows; any ``n`` rows only when no row matched at all.

    A table without a ``cylinders`` column is not labeled and falls back directly. The
    emptiness test stops at the first matched row it finds.
    """
    if "cylinders" not in labeled.columns:
        return labeled.limit(n)
    hits = matched(labeled)
    return labeled.limit(n) if hits.isEmpty() else hits.limit(n)


def _keyed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("vin_pattern", vin_pattern(vin_column(raw)))


def unmatched_patterns(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Valid keys with no mapping row, with their line count and first landing time.

    Lines are reduced to one row per key before the anti-join, so the join sees keys, not lines.
    """
    per_key = (
        _keyed(raw)
        .where(is_valid_key("vin_pattern"))
        .groupBy("vin_pattern")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("landed_at").alias("first_landed_at"))
    )
    known = mapping.select("vin_pattern").distinct()
    return per_key.join(known, "vin_pattern", "left_anti")


def matched_by_fuel_type(raw: DataFrame, reduced_mapping: DataFrame) -> DataFrame:
    """Rows and distinct upper-cased VINs per fuel type of the (one-row-per-key) mapping.

    Lines are labeled with the join of :func:`label`, so a hot key never
    lands in one task; the distinct count is two-level (per fuel type and vehicle first).
    """
    v = vin_column(raw)
    labeled = label(raw.select(v), reduced_mapping)
    return labeled.groupBy("fuel_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(simple_upper(F.col(v))).alias("n_vehicles")
    )


def blank_attribute_rates(raw: DataFrame, reduced_mapping: DataFrame) -> DataFrame:
    """Per attribute, matched rows and those with a blank ('') value.

    Lines are counted per key first; the join and the sums then run over keys only.
    """
    per_key = _keyed(raw).groupBy("vin_pattern").agg(F.count(F.lit(1)).alias("n"))
    hit = per_key.join(reduced_mapping, "vin_pattern")
    sums = [F.coalesce(F.sum("n"), F.lit(0)).alias("n_matched")] + [
        F.coalesce(F.sum(F.when(F.col(a) == "", F.col("n")).otherwise(0)), F.lit(0)).alias(a) for a in ATTRIBUTES
    ]
    totals = hit.agg(*sums)
    rows = totals.select(
        "n_matched",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("n_blank")) for a in ATTRIBUTES])).alias("r"),
    )
    return rows.select(
        F.col("r.attribute").alias("attribute"),
        F.col("n_matched").cast("bigint").alias("n_matched"),
        F.col("r.n_blank").cast("bigint").alias("n_blank"),
        F.when(F.col("n_matched") > 0, F.col("r.n_blank") / F.col("n_matched")).alias("blank_share"),
    )


def match_rate_by_month(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per UTC landing month: lines, lines whose key has a mapping row, and their share."""
    per_key = (
        _keyed(raw)
        .withColumn("month", utc_month(F.col("landed_at")))
        .groupBy("month", "vin_pattern")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = mapping.select("vin_pattern").distinct().withColumn("known", F.lit(True))
    flagged = per_key.join(known, "vin_pattern", "left")
    return (
        flagged.groupBy("month")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).cast("bigint").alias("n_matched"),
        )
        .withColumn("match_rate", F.col("n_matched") / F.col("n_rows"))
    )


def key_line_counts(raw: DataFrame) -> DataFrame:
    """Lines per valid key, reduced on the executors before the shuffle."""
    return _keyed(raw).where(is_valid_key("vin_pattern")).groupBy("vin_pattern").agg(F.count(F.lit(1)).alias("n_rows"))


def top_patterns(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` valid keys with most lines, with rank and share of all lines."""
    counts = key_line_counts(raw)
    top = first_n_ranked(counts, [F.col("n_rows").desc(), F.col("vin_pattern")], k)
    total = _total_rows(raw)
    return top.select("rank", "vin_pattern", "n_rows", (F.col("n_rows") / total).alias("share"))


def vehicles_per_pattern(raw: DataFrame) -> DataFrame:
    """Per valid key: lines, distinct upper-cased VINs and distinct record numbers."""
    v = vin_column(raw)
    return (
        _keyed(raw)
        .where(is_valid_key("vin_pattern"))
        .groupBy("vin_pattern")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(simple_upper(F.col(v))).alias("n_vehicles"),
            F.countDistinct("record_number").alias("n_records"),
        )
    )


def vin_class(vin) -> F.Column:
    """First defect class of a VIN: null, empty, whitespace, non_ascii, bad_length, lower_case, ok."""
    return (
        F.when(vin.isNull(), "null")
        .when(vin == "", "empty")
        .when(vin.rlike(r"\s"), "whitespace")
        .when(F.octet_length(vin) != F.length(vin), "non_ascii")
        .when(F.length(vin) != 17, "bad_length")
        .when(vin.rlike("[a-z]"), "lower_case")
        .otherwise("ok")
    )


def vin_quality_report(raw: DataFrame) -> DataFrame:
    """Lines per VIN defect class and their share of all lines."""
    v = F.col(vin_column(raw))
    counts = raw.groupBy(vin_class(v).alias("vin_class")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = _total_rows(raw)
    return counts.withColumn("share", F.col("n_rows") / total)


def quarantine_reason(vin) -> F.Column:
    """Why a VIN cannot give a usable key (null_vin, short_vin, bad_characters), else null."""
    key = vin_pattern(vin)
    return (
        F.when(vin.isNull(), "null_vin")
        .when(F.length(key) != 9, "short_vin")
        .when(~key.rlike("^[A-Z0-9]{9}$"), "bad_characters")
    )


def split_bad_vins(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined lines with a ``reason``, the other lines unchanged)."""
    v = F.col(vin_column(raw))
    tagged = raw.withColumn("reason", quarantine_reason(v))
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def model_year_mismatches(raw: DataFrame) -> DataFrame:
    """Lines whose four-digit model year is not a year the VIN's year character can stand for.

    The year character (position 10) repeats every 30 years, so a model year agrees when it is
    congruent to the code's base year modulo 30. Lines without a four-digit model year or a valid
    year character are not judged. ``vin_year`` is the year of the code nearest the model year.
    """
    v = F.col(vin_column(raw))
    offset = year_code_offset(v)
    year = F.col("model_year").cast("int")
    judged = raw.where(F.col("model_year").rlike(r"^\d{4}$") & offset.isNotNull())
    base = F.lit(FIRST_CODE_YEAR) + offset
    nearest = base + F.round((year - base) / YEAR_CYCLE).cast("int") * YEAR_CYCLE
    return judged.where(F.pmod(year - base, F.lit(YEAR_CYCLE)) != 0).select(
        "record_number",
        v.alias("vin"),
        "model_year",
        F.upper(F.substring(v, 10, 1)).alias("year_code"),
        nearest.cast("int").alias("vin_year"),
    )


def match_rate_by_make(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per vehicle make (trimmed, upper-cased; null stays null): lines, matched lines and rate.

    Lines are reduced to (make, key) counts before the join with the mapping's keys.
    """
    make = F.upper(F.trim(F.col("vehicle_make")))
    per_key = _keyed(raw).groupBy(make.alias("vehicle_make"), "vin_pattern").agg(F.count(F.lit(1)).alias("n"))
    known = mapping.select("vin_pattern").distinct().withColumn("known", F.lit(True))
    flagged = per_key.join(known, "vin_pattern", "left")
    return (
        flagged.groupBy("vehicle_make")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).cast("bigint").alias("n_matched"),
        )
        .withColumn("match_rate", F.col("n_matched") / F.col("n_rows"))
    )


def results_by_engine(raw: DataFrame, reduced_mapping: DataFrame) -> DataFrame:
    """Inspection outcomes per engine type (fuel type, cylinders) of the matched lines.

    Lines are first counted per (key, result) on the executors; only those counts meet the
    one-row-per-key mapping. ``fail_rate`` is failed over all matched lines of the group.
    """
    per_key = _keyed(raw).groupBy("vin_pattern", "inspection_result").agg(F.count(F.lit(1)).alias("n"))
    engines = reduced_mapping.select("vin_pattern", "fuel_type", "cylinders")

    def n(result):
        return F.sum(F.when(F.col("inspection_result") == result, F.col("n")).otherwise(0)).cast("bigint")

    return (
        per_key.join(engines, "vin_pattern")
        .groupBy("fuel_type", "cylinders")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            n("PASS").alias("n_pass"),
            n("FAIL").alias("n_fail"),
            n("ABORT").alias("n_abort"),
        )
        .withColumn("fail_rate", F.col("n_fail") / F.col("n_rows"))
    )
