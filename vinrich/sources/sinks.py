"""Parquet sinks that replace a dataset while refusing to overwrite their own input."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from vinrich.defaults import EXPORT_FILES, MAX_CLEANED_FILES
from vinrich.sources import fs
from vinrich.workspace import passing_folder


class OverwriteOwnInputError(ValueError):
    """Raised when a write would replace a folder that the written plan still reads."""


def _norm(uri: str) -> str:
    """One spelling for local URIs (``file:///x`` and ``file:/x`` name the same file)."""
    return re.sub(r"^file:/+", "file:/", uri).rstrip("/") + "/"


def guard_target(df: DataFrame, path: str) -> None:
    """Refuse ``path`` when it holds, or lies in, a folder the plan of ``df`` reads.

    Overwriting deletes the target before the plan runs, so such a write would destroy its
    own input and then fail.
    """
    spark = df.sparkSession
    target = _norm(fs.qualified(spark, path))
    for folder in fs.source_folders(df):
        source = _norm(folder)
        if source.startswith(target) or target.startswith(source):
            raise OverwriteOwnInputError(f"{path} overlaps with {folder}, which is read")


def write_compacted(df: DataFrame, path: str, max_files: int | None = MAX_CLEANED_FILES) -> str:
    """Overwrite ``path`` with ``df`` in at most ``max_files`` part files.

    Every task first stores its own rows, and the stored files are then merged. So the rows aren't shuffled,
    lines that belong together stay together, and the merging tasks read compressed columns only.
    ``max_files=None`` keeps one file per task, the right choice for large inputs, where file size
    is bounded by ``spark.sql.files.maxPartitionBytes`` and ``spark.sql.files.maxRecordsPerFile``.
    """
    if max_files is None:
        return write_files(df, path, None)
    guard_target(df, path)
    with passing_folder(df.sparkSession, "to-merge") as parts:
        df.write.parquet(parts, compression="zstd")
        df.sparkSession.read.schema(df.schema).parquet(parts).coalesce(max_files).write.mode("overwrite").parquet(path)
    return path


def write_files(df: DataFrame, path: str, num_files: int | None = EXPORT_FILES) -> str:
    """Overwrite ``path`` with ``df`` as exactly ``num_files`` part files (when not empty).

    A round-robin ``repartition`` keeps the upstream plan (joins, filters) fully parallel and
    narrows only the final write; ``num_files=None`` keeps the plan's own partitioning.
    """
    guard_target(df, path)
    out = df if num_files is None else df.repartition(num_files)
    out.write.mode("overwrite").parquet(path)
    return path
