"""The history of single vehicles: repairs after failures, odometers that run back, distances driven, and a register.

A vehicle is a VIN of 17 ASCII letters or digits, whatever their case. Inspections without one, without a
valid date, or dated after they landed are left out. Lines that arrived several times count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinrich.defaults import ATTRIBUTES
from vinrich.functions.keys import vin_pattern
from vinrich.functions.time import parse_inspection_date, utc_month
from vinrich.operators.labeling import reduce_mapping

_DAY = 86_400_000_000  # microseconds
#: Time that one task looks at in the history of a vehicle.
_STRETCH = 90 * _DAY


def vehicle_inspections(raw: DataFrame) -> DataFrame:
    """Inspections of identifiable vehicles: ``raw`` with ``vin`` in upper case and ``inspected_at``."""
    _, at = parse_inspection_date(F.col("inspection_date"))
    known = raw.where(F.col("vin").rlike(r"^[A-Za-z0-9]{17}\z")).withColumns({"vin": F.upper("vin"), "inspected_at": at})
    return known.where(F.col("inspected_at") <= F.col("landed_at"))


def greatest_before(rows: DataFrame, place: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of the same ``vin`` at a strictly smaller ``place``.

    ``place`` is a time in microseconds, which may be negated to look ahead. Histories are cut into
    stretches of time. Each passes its greatest value on to the later ones, so a VIN that very many
    inspections share is spread over as many tasks as it has stretches.
    """
    placed = rows.withColumns({"__place": place, "__value": value}).withColumn("__stretch", F.floor(F.col("__place") / _STRETCH))
    greatest = placed.groupBy("vin", "__stretch").agg(F.max("__value").alias("__greatest"))
    earlier = Window.partitionBy("vin").orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    passed = greatest.select(F.col("vin").alias("__vin"), F.col("__stretch").alias("__at"), F.max("__greatest").over(earlier).alias("__passed"))
    joined = placed.join(passed, (F.col("vin") == F.col("__vin")) & (F.col("__stretch") == F.col("__at")))
    # A range of values, not of rows, leaves out rows at the same place.
    within = Window.partitionBy("vin", "__stretch").orderBy("__place").rangeBetween(Window.unboundedPreceding, -1)
    found = F.greatest(F.max("__value").over(within), F.col("__passed"))
    return joined.select(*rows.columns, found.alias(name))


def odometer_readings(raw: DataFrame) -> DataFrame:
    """Vehicle inspections with a reading of one to nine digits above 0, as ``odometer``."""
    reading = F.when(F.col("odometer_reading").rlike(r"^[0-9]{1,9}\z"), F.col("odometer_reading").cast("bigint"))
    return vehicle_inspections(raw).withColumn("odometer", reading).where("odometer > 0")


def odometer_rollbacks(raw: DataFrame) -> DataFrame:
    """Readings below the highest one that the vehicle showed at any earlier time.

    Of the highest earlier readings, the first is named.
    """
    rows = odometer_readings(raw).select("vin", "record_number", "inspected_at", "odometer").distinct()
    at = F.unix_micros("inspected_at")
    highest = greatest_before(rows, at, F.struct(F.col("odometer").alias("reading"), (-at).alias("at")), "highest")
    return highest.where(F.col("odometer") < F.col("highest.reading")).select(
        "vin", "record_number", "inspected_at", "odometer", F.col("highest.reading").alias("highest_before"),
        F.timestamp_micros(-F.col("highest.at")).alias("highest_before_at"))


def repairs_after_failure(raw: DataFrame) -> DataFrame:
    """Each failed inspection with the time of the vehicle's next pass, and the whole days until then."""
    rows = vehicle_inspections(raw).where(F.col("inspection_result").isin("FAIL", "PASS")).select(
        "vin", "record_number", "inspected_at", (F.col("inspection_result") == "PASS").alias("passed")).distinct()
    # Looking ahead, the next pass is the greatest of the negated later times.
    ahead = -F.unix_micros("inspected_at")
    found = greatest_before(rows, ahead, F.when(F.col("passed"), ahead), "next").where("not passed")
    return found.select(
        "vin", "record_number", F.col("inspected_at").alias("failed_at"), F.timestamp_micros(-F.col("next")).alias("passed_at"),
        F.floor((-F.col("next") - F.unix_micros("inspected_at")) / F.lit(_DAY)).cast("bigint").alias("days_to_pass"))


def monthly_mileage(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Distance that vehicles of each fuel type drove in each UTC month, and how many vehicles that were.

    The difference between a reading and the vehicle's next one is spread evenly over the time between
    them. Of readings at one time the highest counts. Where the next reading is lower, nothing is counted.
    """
    readings = odometer_readings(raw).groupBy("vin", "inspected_at").agg(F.max("odometer").alias("odometer"))
    ahead = -F.unix_micros("inspected_at")
    # Looking ahead, the next reading is the one at the greatest of the negated later times.
    following = greatest_before(readings, ahead, F.struct(ahead.alias("ahead"), F.col("odometer").alias("reading")), "next")
    driven = following.where(F.col("next.reading") >= F.col("odometer")).select(
        "vin", F.unix_micros("inspected_at").alias("start"), (-F.col("next.ahead")).alias("end"), (F.col("next.reading") - F.col("odometer")).alias("distance"))
    months = F.sequence(*[utc_month(F.timestamp_micros(t)) for t in (F.col("start"), F.col("end") - 1)], F.make_ym_interval(F.lit(0), F.lit(1)))
    parts = driven.withColumn("month", F.explode(months))
    begin, end = [F.unix_date(d) * F.lit(_DAY) for d in (F.col("month"), F.add_months("month", 1))]
    share = (F.least("end", end) - F.greatest("start", begin)) / (F.col("end") - F.col("start"))
    per_vehicle = parts.groupBy("vin", "month").agg(F.sum(F.col("distance") * share).alias("distance")).withColumn("vin_pattern", vin_pattern("vin"))
    return per_vehicle.join(reduce_mapping(mapping), "vin_pattern", "left").groupBy("month", "fuel_type").agg(
        F.count("*").alias("n_vehicles"), F.sum("distance").alias("distance"))


def vehicle_register(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row for each vehicle: its latest result, counts over its history, and its engine specifications.

    Records are counted in two steps that both aggregate before the shuffle. Of several results at the
    latest time, that of the greatest record number and then result is taken.
    """
    latest = F.struct("inspected_at", "record_number", "inspection_result")
    per_record = vehicle_inspections(raw).groupBy("vin", "record_number").agg(
        F.max(F.coalesce(F.col("inspection_result") == "FAIL", F.lit(False))).alias("failed"),
        F.min("inspected_at").alias("first"), F.max(latest).alias("latest"))
    vehicles = per_record.groupBy("vin").agg(
        F.count("*").alias("n_inspections"), F.count_if("failed").alias("n_failed"), F.min("first").alias("first_inspected_at"),
        F.max("latest").alias("latest"))
    keyed = vehicles.select(
        "vin", "n_inspections", "n_failed", "first_inspected_at", F.col("latest.inspected_at").alias("last_inspected_at"),
        F.col("latest.inspection_result").alias("last_result"), vin_pattern("vin").alias("vin_pattern"))
    return keyed.join(reduce_mapping(mapping), "vin_pattern", "left").select(*keyed.columns, *ATTRIBUTES)
