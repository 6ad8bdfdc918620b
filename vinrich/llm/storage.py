"""Intermediate tables in the session's shared checkpoint folder, and global row numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinrich.workspace import new_folder, scratch_root


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there, which cuts its lineage."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(df: DataFrame, purpose: str) -> DataFrame:
    """As :func:`stored`, and drop the shuffle files of ``df`` once it is written, which Spark would keep."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        return stored(df, purpose)
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that stores tables as :func:`stored_alone` does, in a new folder that is removed at the end.

    Store what depends on these tables elsewhere before that.
    """
    folder = new_folder(spark, "passing")
    try:
        yield lambda df, purpose: stored_alone(df, f"{folder.rsplit('/', 1)[1]}/{purpose}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the position of each row in ``order``, from 0 and without gaps.

    Rows are range-partitioned on the order, so no task holds them all; rows that are equal in
    ``order`` may swap places, and are spread over tasks even if they are many.
    """
    scratch_root(df.sparkSession)
    spread = df.withColumn("__tie", F.monotonically_increasing_id())
    keys = [*order, F.col("__tie")]
    ranged = spread.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("__tie").checkpoint()
    # The id holds the partition above bit 33 and the place in the partition below it.
    placed = ranged.withColumn("__id", F.monotonically_increasing_id())
    part = F.shiftright("__id", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition, so this window and the broadcast are bounded.
    starts = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    return (
        placed.withColumn("__part", part)
        .join(F.broadcast(starts), "__part")
        .withColumn(name, F.col("__start") + F.col("__id").bitwiseAND((1 << 33) - 1))
        .drop("__part", "__start", "__id")
    )
