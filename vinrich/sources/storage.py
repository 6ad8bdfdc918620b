"""Storage footprint of a written dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinrich.sources import fs

_GIB = float(2**30)


def footprint(spark: SparkSession, path: str) -> DataFrame:
    """One row: data files, their total bytes and GiB under ``path`` (0s when missing).

    Files count at any depth, empty ones too, unless their own names start with '.' or '_'
    (checksums, success markers). A single file counts as itself.
    """
    sizes = fs.file_sizes(spark, path)
    row = (len(sizes), sum(sizes), sum(sizes) / _GIB)
    return spark.createDataFrame([row], "n_files long, total_bytes long, size_gib double")
