"""Shuffled shards of equal row counts, by a keyed permutation of the row numbers.

A Feistel network permutes the numbers 0 to n-1, so the place of row ``i`` in the shuffled order is
computed from ``i``, ``n`` and the seed alone: shard = place mod shards, slot = place div shards.
The inverse finds the row for a shard and slot, which lets a loader jump to any example without a
stored order. Nothing is shuffled to draw the order; rows move only to get their numbers.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinrich.llm.storage import numbered

ROUNDS = 6
#: Walks longer than this are not to be expected: a step leaves the range with odds below 1/sqrt(n).
MAX_WALK = 64


def _sides(n: int) -> tuple[int, int]:
    """Sizes of the two halves; their product is n or slightly more."""
    a = isqrt(max(n, 1) - 1) + 1
    return a, -(-max(n, 1) // a)


def _noise(x: Column, seed: int, k: int, size: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(k), x), F.lit(size))


def _forward(x: Column, n: int, seed: int) -> Column:
    """One pass of the network. Even rounds change the high half, odd rounds the low half."""
    a, b = _sides(n)
    state = F.struct(F.floor(x / b).cast("long").alias("hi"), F.pmod(x, F.lit(b)).alias("lo"))

    def step(s: Column, k: Column) -> Column:
        hi = F.when(k % 2 == 0, F.pmod(s.hi + _noise(s.lo, seed, k, a), F.lit(a))).otherwise(s.hi)
        lo = F.when(k % 2 == 1, F.pmod(s.lo + _noise(s.hi, seed, k, b), F.lit(b))).otherwise(s.lo)
        return F.struct(hi.alias("hi"), lo.alias("lo"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), state, step, lambda s: s.hi * b + s.lo)


def _backward(x: Column, n: int, seed: int) -> Column:
    a, b = _sides(n)
    state = F.struct(F.floor(x / b).cast("long").alias("hi"), F.pmod(x, F.lit(b)).alias("lo"))

    def step(s: Column, k: Column) -> Column:
        hi = F.when(k % 2 == 0, F.pmod(s.hi - _noise(s.lo, seed, k, a), F.lit(a))).otherwise(s.hi)
        lo = F.when(k % 2 == 1, F.pmod(s.lo - _noise(s.hi, seed, k, b), F.lit(b))).otherwise(s.lo)
        return F.struct(hi.alias("hi"), lo.alias("lo"))

    return F.aggregate(F.sequence(F.lit(ROUNDS - 1), F.lit(0), F.lit(-1)), state, step, lambda s: s.hi * b + s.lo)


def _walk(once, x: Column, n: int, seed: int) -> Column:
    """Apply ``once`` until the value lies below n again, which keeps it a permutation of 0 to n-1."""
    more = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_WALK)), once(x, n, seed),
        lambda y, _: F.when(y < n, y).otherwise(once(y, n, seed)),
    )
    return F.when(more < n, more).otherwise(F.raise_error(F.lit("cycle walk too long; take another seed")).cast("long"))


def place_of(row: Column, n: int, seed: int = 0) -> Column:
    """Place of row number ``row`` (0 to n-1) in the shuffled order."""
    return _walk(_forward, row.cast("long"), n, seed)


def row_at(shard: Column, slot: Column, shards: int, n: int, seed: int = 0) -> Column:
    """The row number that lies at ``slot`` of ``shard``."""
    return _walk(_backward, slot.cast("long") * shards + shard, n, seed)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all documents into ``shards`` shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; 1 for a null text), text_crc32, row_number,
    shard and slot. Rows are numbered by doc_id and then text, so the same table gives the same
    shards whatever its file layout. Null ids come first, repeated rows keep a slot each, an empty
    table gives an empty result, and other columns of ``docs`` are ignored.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    text = F.coalesce("text", F.lit(""))
    small = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("__text"),
    )
    rows = numbered(small, [F.col("doc_id"), F.col("text_crc32"), F.col("__text")], "row_number").drop("__text")
    n = rows.count()
    place = rows.withColumn("__place", place_of(F.col("row_number"), n, seed))
    return place.select(
        "*", F.pmod("__place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("__place") / shards).cast("long").alias("slot"),
    ).drop("__place")
