"""Queries on how inspection files landed, against the landing manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinrich.operators import landing
from vinrich.sources.tables import inspections, landed_files


def landed_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against received line counts of every landed file."""
    return landing.reconcile_files(landed_files(spark, folder), inspections(spark, folder))


LANDED_FILE_RECONCILIATION_SQL = """
SELECT f.file_id, f.file_name, f.declared_rows, coalesce(c.n, 0) AS actual_rows,
       CASE WHEN f.declared_rows IS NULL THEN 'missing_declaration'
            WHEN f.declared_rows = coalesce(c.n, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM landed_files f LEFT JOIN (SELECT source_file, count(*) AS n FROM inspection_raw GROUP BY 1) c
  ON c.source_file = f.file_name
"""


def rejected_header_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose header failed the landing check, with their line counts."""
    return landing.rejected_files(landed_files(spark, folder), inspections(spark, folder))


REJECTED_HEADER_FILES_SQL = """
SELECT f.file_id, f.file_name, f.landed_at, coalesce(c.n, 0) AS n_lines
FROM landed_files f LEFT JOIN (SELECT source_file, count(*) AS n FROM inspection_raw GROUP BY 1) c
  ON c.source_file = f.file_name
WHERE NOT f.header_ok
"""

DEDUPED_COLUMNS = [
    "record_number", "vin", "inspection_date", "model_year", "vehicle_make", "fuel_type_code",
    "odometer_reading", "zip_code", "inspection_result", "wheel_removed_5", "source_file", "landed_at",
]


def deduped_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """One line per record number, from its earliest landing (not stored)."""
    return landing.dedupe_records(inspections(spark, folder), DEDUPED_COLUMNS)


DEDUPE_INSPECTIONS_SQL = f"""
SELECT {', '.join(DEDUPED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY record_number ORDER BY landed_at, source_file,
         {', '.join(c + ' NULLS FIRST' for c in DEDUPED_COLUMNS if c not in ('landed_at', 'source_file'))}) AS rn
  FROM inspection_raw) t
WHERE rn = 1
"""


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose lines all arrived before in an earlier file."""
    return landing.resent_files(inspections(spark, folder))


RESENT_FILES_SQL = """
WITH r AS (SELECT record_number, source_file, landed_at,
                  min(landed_at) OVER (PARTITION BY record_number) AS first_at FROM inspection_raw),
f AS (SELECT source_file, any_value(landed_at) AS landed_at, count(*) AS n_lines,
             count(*) FILTER (WHERE first_at < landed_at) AS n_seen, min(record_number) AS first_record
      FROM r GROUP BY 1)
SELECT f.source_file, f.landed_at, f.n_lines,
       (SELECT r2.source_file FROM inspection_raw r2
        WHERE r2.record_number = f.first_record AND r2.source_file <> f.source_file
        ORDER BY r2.landed_at, r2.source_file LIMIT 1) AS earlier_file
FROM f WHERE f.n_seen = f.n_lines AND f.n_lines > 0
"""


def parse_inspection_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with the format of its inspection date and the UTC timestamp it denotes."""
    parsed = landing.with_parsed_dates(inspections(spark, folder))
    return parsed.select("record_number", "source_file", "date_format", "inspection_ts")


_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
_US = r"^\d{2}/\d{2}/\d{4}$"
_PARSED_DATES = f"""
SELECT *,
  CASE WHEN regexp_matches(inspection_date, '{_ISO}')
       THEN try_strptime(inspection_date, '%Y-%m-%dT%H:%M:%S') END AS iso_ts,
  CASE WHEN regexp_matches(inspection_date, '{_US}')
       THEN try_strptime(inspection_date, '%m/%d/%Y') END AS us_ts
FROM inspection_raw
"""
PARSE_INSPECTION_DATES_SQL = f"""
SELECT record_number, source_file,
  CASE WHEN inspection_date IS NULL OR trim(inspection_date, ' ') = '' THEN 'empty'
       WHEN iso_ts IS NOT NULL THEN 'iso' WHEN us_ts IS NOT NULL THEN 'us' ELSE 'invalid' END AS date_format,
  CASE WHEN inspection_date IS NULL OR trim(inspection_date, ' ') = '' THEN NULL
       ELSE timezone('UTC', coalesce(iso_ts, us_ts)) END AS inspection_ts
FROM ({_PARSED_DATES}) p
"""


def late_inspections(spark: SparkSession, folder: str, max_days: int = 30) -> DataFrame:
    """Lines that landed more than ``max_days`` days after their inspection."""
    return landing.late_lines(inspections(spark, folder), max_days)


LATE_INSPECTIONS_SQL = f"""
SELECT record_number, source_file, ts AS inspection_ts, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(ts)) / 86400000000) AS BIGINT) AS days_late
FROM (SELECT *, timezone('UTC', coalesce(iso_ts, us_ts)) AS ts FROM ({_PARSED_DATES}) p) t
WHERE ts IS NOT NULL AND floor((epoch_us(landed_at) - epoch_us(ts)) / 86400000000) > 30
"""
