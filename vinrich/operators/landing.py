"""Checks on how inspection files landed: counts, repeats, resent files, dates and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinrich.functions.time import parse_inspection_date


def lines_per_file(raw: DataFrame) -> DataFrame:
    """Lines received per source file, reduced on the executors before the shuffle."""
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))


def reconcile_files(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """Every manifest row with the lines actually received and ok / mismatch / missing_declaration."""
    counts = lines_per_file(raw).withColumnRenamed("source_file", "file_name")
    joined = manifest.join(counts, "file_name", "left")
    actual = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), "missing_declaration")
        .when(F.col("declared_rows") == actual, "ok")
        .otherwise("mismatch")
    )
    return joined.select("file_id", "file_name", "declared_rows", actual.alias("actual_rows"), status.alias("status"))


def rejected_files(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """Files whose header failed the landing check, with the lines they brought."""
    bad = manifest.where(~F.col("header_ok")).select("file_id", "file_name", "landed_at")
    counts = lines_per_file(raw).withColumnRenamed("source_file", "file_name")
    return bad.join(counts, "file_name", "left").select(
        "file_id", "file_name", "landed_at", F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")
    )


def split_rejected_lines(manifest: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines of files with a rejected header, all other lines).

    The rejected file names are a manifest-sized set; lines
    without a manifest row are kept.
    """
    names = manifest.where(~F.col("header_ok")).select(F.col("file_name").alias("source_file")).distinct()
    return raw.join(names, "source_file", "left_semi"), raw.join(names, "source_file", "left_anti")


def dedupe_records(raw: DataFrame, keep: list[str]) -> DataFrame:
    """One line per record_number: the earliest by landed_at, then source_file.

    Lines tied on both are copies, so the smallest in the remaining columns (nulls first) is
    kept, which makes the choice repeatable. The choice is a ``min`` over a struct led by the
    ordering columns; it is aggregated on the executors before the shuffle, so however many
    copies one record has, each task sends at most one row of it.
    """
    rest = [c for c in keep if c not in ("record_number", "landed_at", "source_file")]
    best = F.min(F.struct("landed_at", "source_file", *rest)).alias("best")
    chosen = raw.groupBy("record_number").agg(best)
    return chosen.select(*[F.col("record_number") if c == "record_number" else F.col(f"best.{c}").alias(c) for c in keep])


def resent_files(raw: DataFrame) -> DataFrame:
    """Files all of whose lines arrived before in a file that landed strictly earlier.

    Lines are first counted per (record, file, landing time), which collapses copies inside a
    file on the executors. A window over those counts gives each record its first holder (the
    file with the smallest landing time, then name), so a record repeated in many lines costs
    one row per file that holds it. Per file, lines and lines seen before are summed, and the
    first holder of the file's smallest record number is the earlier file; for a file whose
    lines all came before, that holder landed strictly earlier and so is another file.
    """
    copies = raw.groupBy("record_number", "source_file", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    holder = F.min(F.struct("landed_at", "source_file")).over(Window.partitionBy("record_number"))
    seen = copies.withColumn("__first", holder)
    per_file = seen.groupBy("source_file").agg(
        F.first("landed_at").alias("landed_at"),
        F.sum("n").alias("n_lines"),
        F.sum(F.when(F.col("__first.landed_at") < F.col("landed_at"), F.col("n")).otherwise(0)).alias("n_seen"),
        F.min(F.struct(F.col("record_number"), F.col("__first.source_file").alias("holder"))).alias("__r"),
    )
    resent = per_file.where((F.col("n_seen") == F.col("n_lines")) & (F.col("n_lines") > 0))
    return resent.select(
        "source_file", "landed_at", F.col("n_lines").cast("bigint").alias("n_lines"), F.col("__r.holder").alias("earlier_file")
    )


def with_parsed_dates(raw: DataFrame) -> DataFrame:
    """Add ``date_format`` (iso, us, empty, invalid) and ``inspection_ts`` (UTC)."""
    fmt, ts = parse_inspection_date(F.col("inspection_date"))
    return raw.withColumn("date_format", fmt).withColumn("inspection_ts", ts)


def late_lines(raw: DataFrame, max_days: int = 30) -> DataFrame:
    """Lines that landed more than ``max_days`` whole days after the inspection took place."""
    # Without a valid date there are no days, and the condition on them drops the line.
    parsed = with_parsed_dates(raw)
    seconds = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("inspection_ts"))
    days = F.floor(seconds / F.lit(86_400_000_000)).cast("bigint")
    return (
        parsed.withColumn("days_late", days)
        .where(F.col("days_late") > max_days)
        .select("record_number", "source_file", "inspection_ts", "landed_at", "days_late")
    )
