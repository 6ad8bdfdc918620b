"""Global row numbering without funnelling the data through one task.

A window with an ORDER BY and no PARTITION BY moves every row into a single partition. Here
the rows are range-partitioned and sorted on the order instead, numbered by their place in the
partition, and shifted by the row counts of the partitions before them. The sorted data is
checkpointed so that the numbering and the counts see exactly the same partitions, and so that
a lost executor cannot re-draw the range boundaries half-way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinrich.workspace import scratch_root


def global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (ties broken arbitrarily).

    The order must be total (unique) for the numbering to be repeatable.
    """
    scratch_root(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # The id holds the partition above bit 33 and the place in the partition below it.
    placed = ranged.sortWithinPartitions(*order).checkpoint().withColumn("__id", F.monotonically_increasing_id())
    placed = placed.withColumn("__part", F.shiftright("__id", 33))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this window and the broadcast are bounded by the partition count.
    counts = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    position = F.col("__offset") + F.col("__id").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(offsets), "__part").withColumn(name, position).drop("__id", "__part", "__offset")


#: Rows that one task may put in order after every task has chosen its first ones.
TOP_ROWS = 100_000


def first_n_ranked(df: DataFrame, order: Sequence[Column], n: int | None, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position (all rows when n is None/0).

    Up to ``TOP_ROWS``, each task passes on only its own first ``n``, so the rest is never sorted as a whole.
    """
    if n and n <= TOP_ROWS:
        return df.orderBy(*order).limit(n).withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    ranked = global_row_number(df, order, name)
    return ranked.where(F.col(name) <= n) if n else ranked
