"""Groups of near-duplicate documents: fast similarity sketches, banding, exact verification.

A document's set holds the hashes of its distinct word shingles. The sketch has a fixed number of
bins and is filled in rounds: round i throws every set element into one bin drawn for that round,
with a value between i and i+1, and a bin keeps its smallest value. Later rounds only matter to bins
still empty, so a large set needs one or two rounds. The last rounds name one bin each, which
guarantees that all bins fill. The share of equal bins of two sketches estimates the similarity of
their sets with the concentration of fully independent samples.

Equal sets are merged first. Bands of the sketch then gather sets that may be similar. Each set is
verified against one set of its bands, the links found are contracted to components, and only pairs of
different components are left to compare; a group of copies thus costs about one comparison a member.
Before the exact comparison on full sets, two kinds of bits sort out pairs below the threshold. One bit
of every bin estimates the similarity of sets of any size. Parity bits say for each of 1024 classes of
shingles whether a set holds an odd number of them: every bit that differs stands for at least one shingle
that only one of both sets has, so they never sort out a link.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinrich.llm.storage import stored
from vinrich.llm.words import mixed, slices, windows, word_hashes

_U64 = np.uint64
BINS = 256
#: Rows of a band and number of bands: a pair of similarity 0.8 is missed with odds of 3 in a million.
BAND_ROWS, BANDS = 6, 42
#: Bits of 256 that two sketches may differ in. At similarity s, 128 * (1 - s) differ on average.
SPARE_DEVIATIONS = 5
#: Classes of shingles with a parity bit each.
CLASSES = 1024
#: Times that another member leads each band before all pairs left are compared.
TURNS = 2
_SKETCH = "struct<n:long,set_id:binary,bands:array<long>,bits:array<long>,parity:array<long>>"


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles; the whole sequence is one if it has fewer words than ``width``."""
    return np.unique(windows(hashes, min(width, len(hashes)))) if len(hashes) else hashes


#: An odd factor for every round, and one more to mix the products.
_ROUND = mixed(np.arange(1, 2 * BINS + 1, dtype=_U64)) | _U64(1)
_LAST = _U64(0xD6E8FEB86659FD93)
_EMPTY = _U64(2**64 - 1)


def _drawn(items: np.ndarray, factors: np.ndarray) -> np.ndarray:
    out = items * factors
    out ^= out >> _U64(32)
    out *= _LAST
    return out


def sketch(items: np.ndarray) -> np.ndarray:
    """The filled bins of a set that isn't empty. The round is in the top ten bits of each value."""
    out = np.full(BINS, _EMPTY)
    # Small sets take several rounds at once; rounds beyond the last needed one change nothing.
    step = max(1, BINS // len(items))
    for first in range(0, BINS, step):
        rounds = np.arange(first, min(first + step, BINS), dtype=_U64)[:, None]
        drawn = _drawn(items, _ROUND[first : first + len(rounds), None])
        # Eight bits name the bin, the rest are the value.
        np.minimum.at(out, (drawn >> _U64(56)).view(np.int64), (drawn << _U64(8)) >> _U64(10) | rounds << _U64(54))
        if out.max() != _EMPTY:
            return out
    for k in np.flatnonzero(out == _EMPTY):
        out[k] = _U64(BINS + k) << _U64(54) | _drawn(items, _ROUND[BINS + k]).min() >> _U64(10)
    return out


def _sets(texts: pa.Array, width: int):
    for _, _, data, ends in slices(texts):
        hashes, first = word_hashes(data, ends)
        for a, b in zip(first, first[1:]):
            yield shingle_set(hashes[a:b], width)


def parities(items: np.ndarray) -> np.ndarray:
    """Whether the set holds an odd number of shingles of each class, as bits."""
    odd = np.bincount((items % _U64(CLASSES)).view(np.int64), minlength=CLASSES) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def sketch_column(text: Column, width: int) -> Column:
    """Set size, set identity, band keys, sketch bits and parities of each text (nothing but size 0 without words)."""

    @F.arrow_udf(_SKETCH)
    def run(texts: pa.Array) -> pa.Array:
        place = np.arange(BANDS, dtype=_U64)
        rows = []
        for items in _sets(texts, width):
            if not len(items):
                rows.append({"n": 0, "set_id": None, "bands": None, "bits": None, "parity": None})
                continue
            bins = mixed(sketch(items))
            keys = mixed(place + 1)
            for k in range(BAND_ROWS):
                keys = mixed(keys + bins[k : BAND_ROWS * BANDS : BAND_ROWS])
            both = np.array([items.sum(), mixed(items).sum()], _U64)
            rows.append({
                "n": len(items), "set_id": both.tobytes(), "bands": keys.view(np.int64),
                "bits": np.packbits((bins >> _U64(40) & _U64(1)).astype(bool)).view(np.int64),
                "parity": parities(items),
            })
        return pa.array(rows, pa.struct([
            ("n", pa.int64()), ("set_id", pa.binary()), *((name, pa.list_(pa.int64())) for name in ("bands", "bits", "parity"))]))

    return run(text)


def shingles_column(text: Column, width: int) -> Column:
    """The sorted shingle hashes of each text."""

    @F.arrow_udf("array<long>")
    def run(texts: pa.Array) -> pa.Array:
        sets = [s.view(np.int64) for s in _sets(texts, width)]
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *sets]))

    return run(text)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all nodes of ``links`` (a, b).

    Every round moves each node to its smallest neighbour and the links with it, until none is left.
    Rounds grow with the logarithm of the longest path; links and nodes stay in stored tables.
    """
    steps = []
    links = stored(links.where("a != b"), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("least"))
        step = stored(both.select(F.col("a").alias("node"), F.least("a", "least").alias("root")), "step")
        steps.append(step)
        ends = [step.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab"]
        moved = links.join(ends[0], "a").join(ends[1], "b").where("a_root != b_root")
        links = stored(moved.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("further"))
        found = found.join(later, "root", "left").select("node", F.coalesce("further", "root").alias("root"))
    return stored(found, "components")


def _differing_bits(name: str, size: int) -> Column:
    return reduce(add, (F.bit_count(F.col(f"a_{name}")[k].bitwiseXOR(F.col(f"b_{name}")[k])) for k in range(size // 64)))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    sides = [sets.select(F.col("node").alias(x), F.col("items").alias(f"{x}_items")) for x in "ab"]
    shared = F.size(F.array_intersect("a_items", "b_items")).cast("long")
    both = F.size("a_items").cast("long") + F.size("b_items")
    joined = pairs.join(sides[0], "a").join(sides[1], "b")
    return joined.where(100 * shared >= percent * (both - shared)).select("a", "b")


def _may_link(percent: int) -> Column:
    """Whether two sets of different components may be similar, by their sizes and bits."""
    share = percent / 100
    mean = BINS / 2 * (1 - share)
    spare = mean + SPARE_DEVIATIONS * (mean * (1 + share) / 2) ** 0.5
    return (
        (F.col("a_root") != F.col("b_root"))
        & (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
        & (_differing_bits("bits", BINS) <= spare)
        & ((100 + percent) * _differing_bits("parity", CLASSES) <= (100 - percent) * (F.col("a_n") + F.col("b_n")))
    )


def _split(members: DataFrame, sized: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the bands that hold several components, with their sketches and roots."""
    rooted = sized.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    found = members.join(rooted, "node")
    several = found.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return found.join(several.select("band"), "band", "left_semi")


def without_copies(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One document of each group that :func:`near_duplicates` finds, with the columns of ``docs``.

    A row that repeats a kept one in doc_id and text is a copy, too.
    """
    found = near_duplicates(docs, percent, width).where("kept").select(F.xxhash64("doc_id", "text_hash").alias("key")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.xxhash64("text")).alias("key"))
    return keyed.join(found, "key").dropDuplicates(["key"]).select("row.*")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Link documents of which ``percent`` of all distinct ``width``-word shingles are shared.

    Returns a row for each row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, itself included), kept (doc_id = component_id) and text_hash (xxhash64 of the
    text). A text without words, or a null one, has no shingles and is linked with nothing. Repeated
    rows are copies of each other, and all of them are kept if one is. A null doc_id is the smallest
    only of a group without any other. Other columns of ``docs`` are ignored. An empty table gives an
    empty result.
    """
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch_column(F.col("text"), width).alias("s"))
                  .select("doc_id", "text_hash", "s.*"), "sketches")
    # A node stands for all documents of one set, named by the least hash of their texts.
    known = stored(rows.where("n > 0").groupBy("set_id").agg(
        F.min("text_hash").alias("node"), F.min("doc_id").alias("least_id"),
        *(F.first(c).alias(c) for c in ("n", "bands", "bits", "parity"))), "nodes")

    banded = known.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members"), F.min("node").alias("lead")).where("members > 1")
    members = stored(banded.join(shared.select("band", "lead"), "band"), "members")
    copied = members.select("node").distinct()
    texts = docs.select(F.xxhash64("text").alias("node"), "text").join(copied, "node", "left_semi")
    sets = stored(texts.select("node", shingles_column(F.col("text"), width).alias("items")).dropDuplicates(["node"]), "sets")

    # Each set is first compared with the leading set of most of its bands.
    led = members.where("node != lead").groupBy("node", "lead").agg(F.count("*").alias("times"))
    first = led.groupBy("node").agg(F.max_by("lead", F.struct("times", "lead")).alias("b")).withColumnRenamed("node", "a")
    links = stored(_verified(first, sets, percent), "links")
    roots = components(links)

    # Bands that still hold several components. Shingles that no other set left has can't be shared, which
    # bounds a set's similarity to all others and spares most members of a loose group.
    banded = members.select("band", "node")
    sized = known.select("node", "n", "bits", "parity")
    left = stored(_split(banded, sized, roots).select("node").distinct(), "left")
    items = sets.join(left, "node", "left_semi").select("node", F.explode("items").alias("item"))
    single = items.groupBy("item").agg(F.count("*").alias("times"), F.min("node").alias("node")).where("times = 1")
    own = single.groupBy("node").agg(F.count("*").alias("own"))
    sized = sized.join(left, "node").join(own, "node", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
    sized = stored(sized.drop("own").where(F.col("common") * 100 >= percent * F.col("n")), "sized")

    fields = ("node", "n", "bits", "parity", "root", "common")
    for turn in range(TURNS):
        # Another member leads each band: first the one with the least of its own, which variants of one
        # text are closest to, then any.
        split = _split(banded, sized, roots)
        order = F.xxhash64("node", F.lit(turn)) if turn else F.struct(-F.col("common") / F.col("n"), "node")
        leads = split.groupBy("band").agg(F.min_by(F.struct(*fields), order).alias("lead"))
        leads = leads.select("band", *(F.col(f"lead.{c}").alias(f"b_{c}") for c in fields))
        met = split.select("band", *(F.col(c).alias(f"a_{c}") for c in fields)).join(leads, "band")
        nearest = met.where(_may_link(percent)).groupBy(F.col("a_node").alias("a")).agg(
            F.min_by("b_node", F.struct(_differing_bits("bits", BINS), "b_node")).alias("b"))
        more = stored(_verified(nearest, sets, percent), "links")
        if more.isEmpty():
            break
        links = links.union(more)
        roots = components(links)

    # What is left: pairs that share a band but no component.
    split = stored(_split(banded, sized, roots), "split")
    a, b = (split.select("band", *(F.col(c).alias(f"{x}_{c}") for c in fields)) for x in "ab")
    enough = (100 + percent) * F.least("a_common", "b_common") >= percent * (F.col("a_n") + F.col("b_n"))
    rest = a.join(b, (a.band == b.band) & (F.col("a_node") < F.col("b_node")) & enough & _may_link(percent))
    rest = rest.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()
    roots = components(links.union(_verified(rest, sets, percent)))

    named = known.select("set_id", "node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = named.join(least, "root").select("set_id", "component_id")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(found, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"),
        F.col("doc_id").eqNullSafe(own).alias("kept"), "text_hash",
    )
