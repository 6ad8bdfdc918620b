"""Time helpers that give UTC calendar values whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86400


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of spark.sql.session.timeZone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY_SECONDS).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
US_PATTERN = r"^\d{2}/\d{2}/\d{4}$"


def parse_inspection_date(text: Column) -> tuple[Column, Column]:
    """Classify and parse an inspection date written as text.

    Returns (format, timestamp). The format is 'iso' for YYYY-MM-DDTHH:MM:SS with valid
    calendar values, 'us' for MM/DD/YYYY (midnight), 'empty' for null or blank text and
    'invalid' otherwise; the timestamp is the UTC instant, null unless the format is iso or us.
    Surrounding spaces make a value invalid. The offset is parsed explicitly so the session
    time zone never shifts the result.
    """
    iso_ts = F.when(
        text.rlike(ISO_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
    us_ts = F.when(
        text.rlike(US_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("MM/dd/yyyy XXX")),
    )
    fmt = (
        F.when(text.isNull() | (F.trim(text) == ""), F.lit("empty"))
        .when(iso_ts.isNotNull(), F.lit("iso"))
        .when(us_ts.isNotNull(), F.lit("us"))
        .otherwise(F.lit("invalid"))
    )
    ts = F.coalesce(iso_ts, us_ts)
    return fmt, ts
