"""Profiles of the inspections' keys and VINs, and health checks of the stored mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinrich.operators import labeling, mapping as mapping_ops, profiling
from vinrich.plans.key_queries import KEY_SQL
from vinrich.plans.label_queries import REDUCED_MAPPING_SQL
from vinrich.sources.tables import decoder_catalog, engine_mapping, inspections


def top_patterns(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The keys carrying most lines, to see skew before lookup and join."""
    return profiling.top_patterns(inspections(spark, folder), k)


TOP_PATTERNS_SQL = f"""
SELECT row_number() OVER (ORDER BY n_rows DESC, vin_pattern) AS rank, vin_pattern, n_rows,
       n_rows / (SELECT count(*) FROM inspection_raw) AS share
FROM (SELECT {KEY_SQL} AS vin_pattern, count(*) AS n_rows FROM inspection_raw
      WHERE length({KEY_SQL}) = 9 GROUP BY 1) c
ORDER BY rank LIMIT 20
"""


def vehicles_per_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, distinct vehicles and distinct records per valid key."""
    return profiling.vehicles_per_pattern(inspections(spark, folder))


VEHICLES_PER_PATTERN_SQL = f"""
SELECT {KEY_SQL} AS vin_pattern, count(*) AS n_rows, count(DISTINCT upper(vin)) AS n_vehicles,
       count(DISTINCT record_number) AS n_records
FROM inspection_raw WHERE length({KEY_SQL}) = 9 GROUP BY 1
"""


def vin_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per kind of VIN defect."""
    return profiling.vin_quality_report(inspections(spark, folder))


VIN_QUALITY_REPORT_SQL = """
SELECT vin_class, count(*) AS n_rows, count(*) / (SELECT count(*) FROM inspection_raw) AS share
FROM (SELECT CASE WHEN vin IS NULL THEN 'null'
                  WHEN vin = '' THEN 'empty'
                  WHEN regexp_matches(vin, '\\s') THEN 'whitespace'
                  WHEN regexp_matches(vin, '[^\\x00-\\x7F]') THEN 'non_ascii'
                  WHEN length(vin) <> 17 THEN 'bad_length'
                  WHEN regexp_matches(vin, '[a-z]') THEN 'lower_case'
                  ELSE 'ok' END AS vin_class
      FROM inspection_raw) c
GROUP BY 1
"""


def bad_vins(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose VIN cannot give a usable key, with the reason (not stored)."""
    bad, _ = profiling.split_bad_vins(inspections(spark, folder))
    return bad.select("record_number", "vin", "source_file", "reason")


QUARANTINE_BAD_VINS_SQL = f"""
SELECT record_number, vin, source_file, reason FROM (
  SELECT record_number, vin, source_file,
         CASE WHEN vin IS NULL THEN 'null_vin'
              WHEN length({KEY_SQL}) <> 9 THEN 'short_vin'
              WHEN NOT regexp_full_match({KEY_SQL}, '[A-Z0-9]{{9}}') THEN 'bad_characters' END AS reason
  FROM inspection_raw) t
WHERE reason IS NOT NULL
"""


def mapping_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored more than once in the mapping."""
    return mapping_ops.mapping_duplicates(engine_mapping(spark, folder))


MAPPING_DUPLICATES_SQL = """
SELECT vin_pattern, count(*) AS n_rows,
       count(DISTINCT displacement_l || chr(1) || cylinders || chr(1) || horsepower || chr(1) || fuel_type) AS n_tuples
FROM engine_mapping GROUP BY 1 HAVING count(*) > 1
"""


def reduced_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The stored mapping with one row per key (not stored)."""
    return labeling.reduce_mapping(engine_mapping(spark, folder))


DEDUPE_MAPPING_SQL = REDUCED_MAPPING_SQL


def catalog_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Changed, retired and new keys of the stored mapping against the current catalog."""
    return mapping_ops.catalog_drift(engine_mapping(spark, folder), decoder_catalog(spark, folder))


CATALOG_DRIFT_SQL = f"""
WITH s AS ({REDUCED_MAPPING_SQL}),
c AS (SELECT DISTINCT ON (vin_pattern) vin_pattern, coalesce(displacement_l, '') AS displacement_l,
             coalesce(engine_cylinders, '') AS cylinders, coalesce(horse_power, '') AS horsepower,
             coalesce(fuel_type_primary, '') AS fuel_type
      FROM decoder_catalog
      ORDER BY vin_pattern, coalesce(displacement_l, '') DESC, coalesce(engine_cylinders, '') DESC,
               coalesce(horse_power, '') DESC, coalesce(fuel_type_primary, '') DESC)
SELECT coalesce(s.vin_pattern, c.vin_pattern) AS vin_pattern,
       CASE WHEN c.vin_pattern IS NULL THEN 'retired' WHEN s.vin_pattern IS NULL THEN 'new'
            WHEN s.displacement_l = c.displacement_l AND s.cylinders = c.cylinders
                 AND s.horsepower = c.horsepower AND s.fuel_type = c.fuel_type THEN 'same'
            ELSE 'changed' END AS status,
       CASE WHEN s.vin_pattern IS NOT NULL AND c.vin_pattern IS NOT NULL THEN
         list_filter([CASE WHEN s.displacement_l <> c.displacement_l THEN 'displacement_l' END,
                      CASE WHEN s.cylinders <> c.cylinders THEN 'cylinders' END,
                      CASE WHEN s.horsepower <> c.horsepower THEN 'horsepower' END,
                      CASE WHEN s.fuel_type <> c.fuel_type THEN 'fuel_type' END], lambda x: x IS NOT NULL)
       ELSE CAST([] AS VARCHAR[]) END AS changed_fields
FROM s FULL OUTER JOIN c ON s.vin_pattern = c.vin_pattern
"""


def model_year_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose model year disagrees with the year encoded at VIN position 10."""
    return profiling.model_year_mismatches(inspections(spark, folder))


MODEL_YEAR_MISMATCH_SQL = """
SELECT record_number, vin, model_year, upper(substr(vin, 10, 1)) AS year_code,
       CAST(1979 + pos + round((CAST(model_year AS INTEGER) - 1979 - pos) / 30) * 30 AS INTEGER) AS vin_year
FROM (SELECT *, instr('ABCDEFGHJKLMNPRSTVWXY123456789', upper(substr(vin, 10, 1))) AS pos FROM inspection_raw) t
WHERE regexp_full_match(model_year, '\\d{4}') AND length(upper(substr(vin, 10, 1))) = 1 AND pos > 0
  AND (CAST(model_year AS INTEGER) - 1979 - pos) % 30 <> 0
"""


def match_rate_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle make, the share of lines the stored mapping covers."""
    return profiling.match_rate_by_make(inspections(spark, folder), engine_mapping(spark, folder))


MATCH_RATE_BY_MAKE_SQL = f"""
SELECT upper(trim(vehicle_make)) AS vehicle_make, count(*) AS n_rows,
       count(*) FILTER (WHERE {KEY_SQL} IN (SELECT vin_pattern FROM engine_mapping)) AS n_matched,
       count(*) FILTER (WHERE {KEY_SQL} IN (SELECT vin_pattern FROM engine_mapping)) / count(*) AS match_rate
FROM inspection_raw GROUP BY 1
"""
