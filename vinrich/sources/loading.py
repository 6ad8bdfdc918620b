"""Opening the most useful stage of the data: labeled export, cleaned table or raw sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrich.defaults import SAMPLE_FRACTION, SAMPLE_SEED
from vinrich.operators.sampling import sample_rows
from vinrich.sources import fs
from vinrich.sources.landed_csv import read_landed_csv

STAGES = ("labeled", "cleaned", "raw_sample")


def raw_sample(spark: SparkSession, csv_path: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED,
               key: str | None = None) -> DataFrame:
    """A ``fraction`` sample of the raw landed CSV with all its columns (nothing dropped).

    With ``key`` (e.g. ``record_number``) the sample is keyed and layout-independent; without
    it, Spark's seeded Bernoulli sample is used.
    """
    return sample_rows(read_landed_csv(spark, csv_path), fraction, seed, key)


def load_with_fallback(spark: SparkSession, csv_path: str, parquet_path: str, fraction: float = SAMPLE_FRACTION,
                       seed: int = SAMPLE_SEED, key: str | None = None) -> DataFrame:
    """The cleaned Parquet table when its write committed, else a sample of the raw CSV."""
    if fs.is_complete_dataset(spark, parquet_path):
        return spark.read.parquet(parquet_path)
    return raw_sample(spark, csv_path, fraction, seed, key)


def available_stages(spark: SparkSession, export_path: str | None, parquet_path: str | None) -> list[str]:
    """Stages present on storage, the most processed first; the raw sample is always there."""
    found = []
    if export_path and fs.is_complete_dataset(spark, export_path):
        found.append("labeled")
    if parquet_path and fs.is_complete_dataset(spark, parquet_path):
        found.append("cleaned")
    return found + ["raw_sample"]


def load_by_stage(spark: SparkSession, stage: str, csv_path: str, parquet_path: str | None = None,
                  export_path: str | None = None, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED,
                  key: str | None = None) -> DataFrame:
    """Open ``stage`` (labeled, cleaned, raw_sample) or, for ``auto``, the most processed one.

    An explicit stage is honoured or refused; only ``auto`` falls back. The result carries a
    ``stage`` column naming what was opened.
    """
    present = available_stages(spark, export_path, parquet_path)
    chosen = present[0] if stage == "auto" else stage
    if chosen not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected auto or one of {STAGES}")
    if chosen not in present:
        raise FileNotFoundError(f"stage {chosen!r} is not stored")
    if chosen == "labeled":
        df = spark.read.parquet(export_path)
    elif chosen == "cleaned":
        df = spark.read.parquet(parquet_path)
    else:
        df = raw_sample(spark, csv_path, fraction, seed, key)
    return df.withColumn("stage", F.lit(chosen))
