"""Reports on the history of single vehicles, with SQL that states the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinrich.operators import failure_risk, vehicles, vin_correction
from vinrich.plans.label_queries import REDUCED_MAPPING_SQL
from vinrich.sources.tables import engine_mapping, inspections

# Inspections of identifiable vehicles with a valid time that isn't after their landing.
_VEHICLES = r"""
v AS (
  SELECT * FROM (
    SELECT upper(vin) AS vin, record_number, inspection_result, odometer_reading, landed_at, timezone('UTC', coalesce(
        CASE WHEN regexp_full_match(inspection_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(inspection_date, '%Y-%m-%dT%H:%M:%S') END,
        CASE WHEN regexp_full_match(inspection_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(inspection_date, '%m/%d/%Y') END)) AS seen_at
    FROM inspection_raw WHERE regexp_full_match(vin, '[A-Za-z0-9]{17}')) t
  WHERE seen_at <= landed_at)
"""


def odometer_rollbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Odometer readings below an earlier one of the same vehicle."""
    return vehicles.odometer_rollbacks(inspections(spark, folder))


ODOMETER_ROLLBACKS_SQL = f"""
WITH {_VEHICLES},
r AS (SELECT DISTINCT vin, record_number, seen_at, CAST(odometer_reading AS BIGINT) AS odometer FROM v
      WHERE regexp_full_match(odometer_reading, '[0-9]{{1,9}}') AND CAST(odometer_reading AS BIGINT) > 0),
pairs AS (SELECT r.*, e.odometer AS before, e.seen_at AS before_at FROM r JOIN r e ON e.vin = r.vin AND e.seen_at < r.seen_at)
SELECT vin, record_number, seen_at AS inspected_at, odometer, max(before) AS highest_before,
       arg_min(before_at, (-before, before_at)) AS highest_before_at
FROM pairs GROUP BY ALL HAVING max(before) > odometer
"""


def repair_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Each failed inspection with the vehicle's next pass."""
    return vehicles.repairs_after_failure(inspections(spark, folder))


REPAIR_AFTER_FAILURE_SQL = f"""
WITH {_VEHICLES},
f AS (SELECT DISTINCT vin, record_number, seen_at AS failed_at FROM v WHERE inspection_result = 'FAIL'),
n AS (SELECT f.*, (SELECT min(seen_at) FROM v WHERE v.vin = f.vin AND v.seen_at > f.failed_at AND inspection_result = 'PASS') AS passed_at FROM f)
SELECT *, CAST(floor((epoch_us(passed_at) - epoch_us(failed_at)) / 86400000000) AS BIGINT) AS days_to_pass FROM n
"""


def vehicle_register(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each vehicle with its latest result, history counts and engine specifications (not stored)."""
    return vehicles.vehicle_register(inspections(spark, folder), engine_mapping(spark, folder))


VEHICLE_REGISTER_SQL = f"""
WITH {_VEHICLES},
m AS ({REDUCED_MAPPING_SQL}),
last AS (SELECT DISTINCT ON (vin) vin, inspection_result FROM v ORDER BY vin, seen_at DESC, record_number DESC, inspection_result DESC NULLS LAST)
SELECT v.vin, count(DISTINCT record_number) AS n_inspections,
       count(DISTINCT record_number) FILTER (WHERE v.inspection_result = 'FAIL') AS n_failed, min(seen_at) AS first_inspected_at,
       max(seen_at) AS last_inspected_at, any_value(last.inspection_result) AS last_result, substr(v.vin, 1, 8) || substr(v.vin, 10, 1) AS vin_pattern,
       any_value(displacement_l) AS displacement_l, any_value(cylinders) AS cylinders, any_value(horsepower) AS horsepower,
       any_value(m.fuel_type) AS fuel_type
FROM v JOIN last ON last.vin = v.vin LEFT JOIN m ON m.vin_pattern = substr(v.vin, 1, 8) || substr(v.vin, 10, 1)
GROUP BY v.vin
"""


def monthly_mileage_by_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Distance driven in each month by vehicles of each fuel type."""
    return vehicles.monthly_mileage(inspections(spark, folder), engine_mapping(spark, folder))


MONTHLY_MILEAGE_BY_FUEL_SQL = f"""
WITH {_VEHICLES},
m AS ({REDUCED_MAPPING_SQL}),
r AS (SELECT vin, timezone('UTC', seen_at) AS since, max(CAST(odometer_reading AS BIGINT)) AS odometer FROM v
      WHERE regexp_full_match(odometer_reading, '[0-9]{{1,9}}') AND CAST(odometer_reading AS BIGINT) > 0 GROUP BY ALL),
s AS (SELECT vin, since, odometer, lead(since) OVER k AS until, lead(odometer) OVER k - odometer AS distance FROM r
      WINDOW k AS (PARTITION BY vin ORDER BY since)),
p AS (SELECT *, unnest(generate_series(date_trunc('month', since), until - INTERVAL 1 microsecond, INTERVAL 1 month)) AS month FROM s WHERE distance >= 0)
SELECT CAST(month AS DATE) AS month, fuel_type, count(DISTINCT vin) AS n_vehicles,
       sum(distance * (epoch_us(least(until, month + INTERVAL 1 month)) - epoch_us(greatest(since, month))) / (epoch_us(until) - epoch_us(since))) AS distance
FROM p LEFT JOIN m ON vin_pattern = substr(vin, 1, 8) || substr(vin, 10, 1) GROUP BY ALL
"""


def correct_mistyped_vins(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with an unusable VIN, and the VIN that was meant."""
    return vin_correction.correct_mistyped_vins(inspections(spark, folder))


# Characters beyond ASCII take several bytes, which would count as several typing errors; none is usable in a VIN.
CORRECT_MISTYPED_VINS_SQL = r"""
WITH lines AS (SELECT *, translate(vin, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS written FROM inspection_raw WHERE vin IS NOT NULL),
good AS (SELECT DISTINCT written AS g FROM lines WHERE regexp_full_match(written, '[0-9A-HJ-NPR-Z]{17}')),
bad AS (SELECT record_number, source_file, vin, trim(written, ' ') AS read FROM lines WHERE NOT regexp_full_match(written, '[0-9A-HJ-NPR-Z]{17}')),
texts AS (SELECT DISTINCT read, regexp_replace(read, '[^ -~]', '?', 'g') AS plain FROM bad),
found AS (SELECT read, g FROM texts JOIN good ON length(plain) BETWEEN 16 AND 18 AND levenshtein(plain, g) = 1 WHERE NOT regexp_full_match(read, '[0-9A-HJ-NPR-Z]{17}')
          UNION ALL SELECT read, read FROM texts WHERE regexp_full_match(read, '[0-9A-HJ-NPR-Z]{17}')),
counted AS (SELECT read, count(*) AS n, min(g) AS g FROM found GROUP BY read)
SELECT record_number, source_file, vin, coalesce(n, 0) AS n_candidates, CASE WHEN n = 1 THEN g END AS corrected_vin FROM bad LEFT JOIN counted USING (read)
"""


def predict_inspection_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Later inspections with their risk of failing, by a model of the earlier ones."""
    return failure_risk.failure_risk(inspections(spark, folder), engine_mapping(spark, folder))
