"""Row sampling: Spark's seeded Bernoulli sample and a layout-independent keyed sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrich.defaults import SAMPLE_FRACTION, SAMPLE_SEED
from vinrich.functions.keys import keyed_bucket

_MODULUS = 10000


def keyed_sample(df: DataFrame, key: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Rows whose md5(seed:key) bucket falls under ``fraction``.

    The decision depends only on the row key, so the same rows are kept for any partitioning,
    file layout or rerun, and repeated lines (same key) are kept or dropped together. It is a
    narrow filter: no shuffle, and Catalyst keeps it beside the scan.
    """
    return df.where(keyed_bucket(F.col(key), seed, _MODULUS) < F.lit(int(round(fraction * _MODULUS))))


def sample_rows(df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED, key: str | None = None) -> DataFrame:
    """A sample of about ``fraction`` of the rows.

    With ``key`` the keyed sample is used; without one, Spark's seeded Bernoulli sample, whose
    rows change when the partitioning changes.
    """
    if key is not None:
        return keyed_sample(df, key, fraction, seed)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
