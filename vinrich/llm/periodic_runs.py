"""Stretches of text that repeat themselves: the same few words, or the same passage, over and over.

A run is a stretch of words with a smallest period q that is at least four periods and six words long and
can't be extended. Periods are sought by octave: for those from P up to 2P, every P-th word is a boundary,
and the block of P words after it is compared with the blocks that start P to 2P words later. A run
shows as matches at several boundaries in a row, from which it is followed word by word to both ends.

Long texts are cut into overlapping tiles that grow with the octave and are solved one by one. Their
pieces are brought together by document and period, and those that overlap by a period are one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from vinrich.llm.storage import stored
from vinrich.llm.words import mixed, slices, word_hashes

_U64 = np.uint64
#: Words in a tile of the first octaves.
TILE = 1 << 20
#: A run is at least so many periods and so many words long.
PERIODS, LEAST = 4, 6
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def tiles(n: int, longest: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """``(begin, end, low, high)``: overlapping tiles of ``n`` words, and the periods to seek in each (high excluded).

    Half of a tile overlaps the next, which is more than eight times any of its periods.
    """
    low = 1
    while low <= longest:
        high = longest + 1 if size >= n else min(size // 16, longest + 1)
        for begin in range(0, max(n - size // 2, 1), size // 2):
            yield begin, min(begin + size, n), low, high
        low, size = high, size * 4


def _least_factors(n: int) -> np.ndarray:
    """The smallest prime factor of each number up to ``n`` (1 for 1)."""
    out = np.arange(n + 1)
    for p in range(2, int(n**0.5) + 1):
        if out[p] == p:
            multiples = out[p * p :: p]
            multiples[multiples == np.arange(p * p, n + 1, p)] = p
    return out


def _is_smallest(block: np.ndarray, at: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """Whether a stretch with ``period`` has no smaller one, which would divide it."""
    out, rest = np.ones(len(at), bool), period.copy()
    least = _least_factors(int(period.max(initial=1)))
    while (rest > 1).any():
        factor = least[rest]
        part = period // factor
        # Two blocks cover all that has to match.
        far = at + np.maximum(period - part - size, 0)
        out &= (factor == 1) | (block[at] != block[at + part]) | (block[far] != block[far + part])
        rest //= factor
    return out


def repeats(words: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """``(start, end, period)`` of the runs of ``words`` with a period from ``low`` to ``high`` (excluded)."""
    size, block = 1, words
    while size < high and len(block) > size:
        if 2 * size > low:
            rows = -(-len(block) // size)
            grid = np.zeros(rows * size, _U64)
            grid[: len(block)] = block
            grid = grid.reshape(rows, size)
            # Row i, column j: the block at i * size equals the one size + j words later.
            row, column = np.nonzero(grid[1:] == grid[:-1, :1])
            sort = np.lexsort((row, column))
            row, period = row[sort], column[sort] + size
            begins = np.flatnonzero(np.diff(row, prepend=-2) - 1 | np.diff(period, prepend=0))
            first, q = row[begins] * size, period[begins]
            n = np.diff(np.append(begins, len(row)))
            matching = np.maximum(LEAST, PERIODS * q) - q
            fit = (n >= (matching + 1) // size - 1) & (q >= low) & (q < high)
            first, q, n = first[fit], q[fit], n[fit]
            fit = _is_smallest(block, first, q, size)
            for a, p, b in zip(first[fit].tolist(), q[fit].tolist(), (first + n * size)[fit].tolist()):
                left, right = max(a - size, 0), min(b + size, len(words) - p)
                differ = np.flatnonzero(words[left:a] != words[left + p : a + p])
                start = left + differ[-1] + 1 if len(differ) else left
                differ = np.flatnonzero(words[b:right] != words[b + p : right + p])
                end = (b + differ[0] if len(differ) else max(right, b)) + p
                if end - start >= max(LEAST, PERIODS * p):
                    yield start, end, p
        block = mixed(block[:-size] * _U64(3) + block[size:])
        size *= 2


def pieces(texts: pa.Array, tile: int) -> Iterator[np.ndarray]:
    """Rows of text, start, end and period for the runs of every tile."""
    for first, last, data, ends in slices(texts):
        words, begins = word_hashes(data, ends, lower=False)
        longest = int(np.diff(begins).max()) // PERIODS
        # A word of its own between two texts keeps runs within one.
        marks = mixed(np.arange(1, last - first, dtype=_U64) + _U64(1 << 40))
        words, begins = np.insert(words, begins[1:-1], marks), begins + np.arange(last - first + 1)
        found = [
            (begin + start, begin + end, period) for begin, stop, low, high in tiles(len(words), longest, tile)
            for start, end, period in repeats(words[begin:stop], low, high)]
        if found:
            start, end, period = np.array(found).T
            text = np.searchsorted(begins, start, "right") - 1
            yield np.stack([text + first, start - begins[text], end - begins[text], period])


def _finder(tile: int):
    piece = StructType([StructField(c, LongType()) for c in ("start", "end", "period")])

    @F.arrow_udf(ArrayType(piece))
    def find(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((4, 0), np.int64), *pieces(texts, tile)], axis=1)
        found = found[:, np.argsort(found[0], kind="stable")]
        ends = np.searchsorted(found[0], np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([*map(pa.array, found[1:])], piece.names))

    return find


@F.arrow_udf(StringType())
def _without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    ends = np.insert(np.cumsum(runs.value_lengths().to_numpy(zero_copy_only=False)), 0, 0)
    start, length, period = (runs.flatten().field(c).to_numpy() for c in ("start", "length", "period"))
    for k, text in enumerate(texts.cast(pa.large_binary())):
        words, own = text.as_py().split(), slice(ends[k], ends[k + 1])
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start[own] + period[own], 1)
        np.add.at(change, start[own] + length[own], -1)
        out.append(b" ".join(compress(words, np.cumsum(change[:-1]) == 0)))
    return pa.array(out, pa.binary()).cast(pa.string())


def find_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """``docs`` (with a column text) and two columns more, which replace those of the same names.

    runs: start (word number from 0), length and period of each run, in this order. collapsed: the words
    of the text joined by one space, without those that any run repeats after its first period.

    Words are separated by spaces and the control characters 9 to 13. Texts without a run have an empty
    list; null and empty ones collapse to an empty text. Repeated rows all stay, and an empty table gives an
    empty result. Only texts with runs are moved between tasks.
    """
    others = [c for c in docs.columns if c not in ("runs", "collapsed")]
    solved = docs.select(F.struct(*others).alias("row"), _finder(tile)("text").alias("pieces"))
    some = stored(solved.where(F.size("pieces") > 0).withColumn("id", F.monotonically_increasing_id()), "pieces")
    by_period = Window.partitionBy("id", "period").orderBy("start", "end")
    reached = F.max("end").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int")
    stitched = some.select("id", F.inline("pieces")).withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_period))
    whole = stitched.groupBy("id", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    runs = whole.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    with_runs = some.join(runs, "id").select("row", "runs", _without_repeats("row.text", "runs").alias("collapsed"))
    words = F.array_remove(F.split(F.coalesce("row.text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    without = solved.where(F.size("pieces") == 0).select("row", F.array().cast(_RUNS).alias("runs"), F.array_join(words, " ").alias("collapsed"))
    return with_runs.union(without).select(*(F.col("row")[c].alias(c) for c in others), "runs", "collapsed")
