"""Labeling of cleaned inspections with the stored engine mapping, and what follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrich.defaults import ATTRIBUTES, PREVIEW_ROWS, SAMPLE_FRACTION, SAMPLE_SEED
from vinrich.operators import labeling, profiling, sampling
from vinrich.operators.cleaning import cleaned
from vinrich.plans.key_queries import KEY_SQL
from vinrich.sources.tables import engine_mapping, inspections

CLEANED_COLUMNS = (
    "record_number, vin, inspection_date, model_year, vehicle_make, fuel_type_code, "
    "odometer_reading, zip_code, inspection_result, wheel_removed_5"
)
CLEANED_SQL = f"SELECT {CLEANED_COLUMNS} FROM inspection_raw"

# The stored mapping reduced to one row per key: the greatest attribute tuple.
REDUCED_MAPPING_SQL = """
SELECT DISTINCT ON (vin_pattern) vin_pattern, displacement_l, cylinders, horsepower, fuel_type
FROM engine_mapping
ORDER BY vin_pattern, displacement_l DESC, cylinders DESC, horsepower DESC, fuel_type DESC
"""


def labeled_sql(mapping_sql: str, join: str = "LEFT JOIN") -> str:
    cols = ", ".join(f"i.{c.strip()}" for c in CLEANED_COLUMNS.split(","))
    return f"""
SELECT i.vin_pattern, {cols}, m.displacement_l, m.cylinders, m.horsepower, m.fuel_type
FROM (SELECT {KEY_SQL} AS vin_pattern, * FROM inspection_raw) i
{join} ({mapping_sql}) m ON m.vin_pattern = i.vin_pattern
"""


def labeled(spark: SparkSession, folder: str) -> DataFrame:
    return labeling.label(cleaned(inspections(spark, folder)), engine_mapping(spark, folder))


def label_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned inspection row with the stored specifications of its key (or nulls)."""
    return labeled(spark, folder)


LABEL_LEFT_JOIN_SQL = labeled_sql("SELECT * FROM engine_mapping")


def filter_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled rows that found a mapping row."""
    return labeling.matched(labeled(spark, folder))


FILTER_MATCHED_SQL = labeled_sql("SELECT * FROM engine_mapping", "JOIN")


def match_count(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled rows and matched labeled rows, counted from per-key totals."""
    return labeling.match_count(inspections(spark, folder), engine_mapping(spark, folder))


MATCH_COUNT_SQL = f"SELECT count(*) AS n_rows, count(cylinders) AS n_matched FROM ({LABEL_LEFT_JOIN_SQL}) l"


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and sorted column names of the cleaned table."""
    return profiling.dataset_profile(cleaned(inspections(spark, folder)))


DATASET_PROFILE_SQL = """
SELECT count(*) AS n_rows, CAST(10 AS INTEGER) AS n_columns,
       ['fuel_type_code', 'inspection_date', 'inspection_result', 'model_year', 'odometer_reading',
        'record_number', 'vehicle_make', 'vin', 'wheel_removed_5', 'zip_code'] AS column_names
FROM inspection_raw
"""


def preview(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS, order: str | None = None) -> DataFrame:
    """A few cleaned rows, in ``order`` when one is given."""
    return profiling.preview(cleaned(inspections(spark, folder)), n, order)


def preview_matched(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` matched labeled rows, or any labeled rows when none matched."""
    return profiling.preview_matched(labeled(spark, folder), n)


def sample_rows(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A keyed 1% sample of the cleaned rows that does not depend on file layout."""
    return sampling.keyed_sample(cleaned(inspections(spark, folder)), "record_number", fraction, seed)


SAMPLE_ROWS_SQL = f"""
SELECT {CLEANED_COLUMNS} FROM inspection_raw
WHERE CAST(concat('0x', substr(md5('{SAMPLE_SEED}:' || record_number), 1, 8)) AS BIGINT) % 10000
      < {int(SAMPLE_FRACTION * 10000)}
"""


def relabel_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel an already labeled table: the old attributes are replaced, not duplicated."""
    mapping = labeling.reduce_mapping(engine_mapping(spark, folder))
    once = labeling.label(cleaned(inspections(spark, folder)), mapping)
    return labeling.label(once, mapping)


RELABEL_IDEMPOTENT_SQL = labeled_sql(REDUCED_MAPPING_SQL)


def unmatched_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Valid keys the stored mapping lacks, with their line counts: the next lookup work list."""
    return profiling.unmatched_patterns(inspections(spark, folder), engine_mapping(spark, folder))


UNMATCHED_PATTERNS_SQL = f"""
SELECT {KEY_SQL} AS vin_pattern, count(*) AS n_rows, min(landed_at) AS first_landed_at
FROM inspection_raw
WHERE length({KEY_SQL}) = 9 AND {KEY_SQL} NOT IN (SELECT vin_pattern FROM engine_mapping)
GROUP BY 1
"""


def matched_by_fuel_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and vehicles per stored fuel type; unmatched rows form the null group."""
    mapping = labeling.reduce_mapping(engine_mapping(spark, folder))
    return profiling.matched_by_fuel_type(inspections(spark, folder), mapping)


MATCHED_BY_FUEL_TYPE_SQL = f"""
SELECT m.fuel_type, count(*) AS n_rows, count(DISTINCT upper(i.vin)) AS n_vehicles
FROM inspection_raw i LEFT JOIN ({REDUCED_MAPPING_SQL}) m ON m.vin_pattern = {KEY_SQL.replace('vin', 'i.vin')}
GROUP BY 1
"""


def blank_attribute_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of matched rows with a blank value, per engine attribute."""
    mapping = labeling.reduce_mapping(engine_mapping(spark, folder))
    return profiling.blank_attribute_rates(inspections(spark, folder), mapping)


BLANK_ATTRIBUTE_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS attribute, count(*) AS n_matched, count(*) FILTER (WHERE m.{a} = '') AS n_blank,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE m.{a} = '') / count(*) END AS blank_share
FROM inspection_raw i JOIN ({REDUCED_MAPPING_SQL}) m ON m.vin_pattern = {KEY_SQL.replace('vin', 'i.vin')}"""
    for a in ATTRIBUTES
)


def match_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing month, the share of lines whose key the stored mapping covers."""
    return profiling.match_rate_by_month(inspections(spark, folder), engine_mapping(spark, folder))


MATCH_RATE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE {KEY_SQL} IN (SELECT vin_pattern FROM engine_mapping)) AS n_matched,
       count(*) FILTER (WHERE {KEY_SQL} IN (SELECT vin_pattern FROM engine_mapping)) / count(*) AS match_rate
FROM inspection_raw GROUP BY 1
"""


def fail_rate_by_engine(spark: SparkSession, folder: str) -> DataFrame:
    """Pass, fail and abort counts of matched inspections per fuel type and cylinder count."""
    mapping = labeling.reduce_mapping(engine_mapping(spark, folder))
    return profiling.results_by_engine(inspections(spark, folder), mapping)


FAIL_RATE_BY_ENGINE_SQL = f"""
SELECT m.fuel_type, m.cylinders, count(*) AS n_rows,
       count(*) FILTER (WHERE i.inspection_result = 'PASS') AS n_pass,
       count(*) FILTER (WHERE i.inspection_result = 'FAIL') AS n_fail,
       count(*) FILTER (WHERE i.inspection_result = 'ABORT') AS n_abort,
       count(*) FILTER (WHERE i.inspection_result = 'FAIL') / count(*) AS fail_rate
FROM inspection_raw i JOIN ({REDUCED_MAPPING_SQL}) m ON m.vin_pattern = {KEY_SQL.replace('vin', 'i.vin')}
GROUP BY 1, 2
"""
