"""Scores of texts under a probabilistic suffix tree over words.

A context is a run of up to ``DEPTH`` words before a word. Every run of words that occurs ``LEAST_COUNT``
times or more in training is counted, whatever the size of the corpus, so the tree grows with it. A
context enters the tree only if the words after it diverge from those after the context without its
first word. A text is scored from the longest context of the tree that precedes each word.

The tree is a stored table, and is built and looked up by joins. What a longer context changes in the
odds of a word depends on the run of both alone, so a text's score is the sum of one value for each run
in it. Two things of fixed size are shared with all workers to save joins, and never change a result: the
values of the most frequent runs, and a bitmap that rules out most runs that aren't in a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinrich.llm.storage import passing_tables, stored_alone as stored
from vinrich.llm.words import mixed, slices, word_hashes

_U64 = np.uint64
#: Occurrences in training from which a run of two words or more is kept.
LEAST_COUNT = 4
#: Words in a context, at most.
DEPTH = 4
#: Least information, in bits over all its occurrences, that a context must add to its suffix.
LEAST_GAIN = 50.0
#: Pseudo-count of unseen words after a context.
PRIOR = 5.0
#: Runs whose values are shared with all workers, at most; the others are looked up by a join.
SHARED = 1 << 20
#: Bits of a bitmap, at least and at most, as powers of two. Beyond that it rules out less.
PLACE_BITS = (20, 30)
#: Where the numbers of the bits that a key sets there begin in the key.
KEY_BITS = (0, 6, 12)
#: Keys that a task gathers before it counts them, and bytes of text whose keys are brought together in one group, about.
GATHERED, GROUP_BYTES = 1 << 21, 1 << 23
START, END = _U64(0x2545F4914F6CDD1D), _U64(0x5BD1E9955BD1E995)


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice: token hashes, and where each text's tokens begin.

    Tokens are the start of a text, its words and its end.
    """
    for first, last, data, ends in slices(texts):
        hashes, begins = word_hashes(data, ends)
        marks = np.tile(np.array([START, END]), last - first)
        yield np.insert(hashes, np.repeat(begins, 2)[1:-1], marks), begins + 2 * np.arange(last - first + 1)


def runs(hashes: np.ndarray, begins: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1: the key of the run that ends at each token, and whether it lies in one text."""
    place = np.arange(len(hashes)) - np.repeat(begins[:-1], np.diff(begins))
    keys = hashes
    yield keys, place >= 0
    for length in range(2, longest + 1):
        keys = np.concatenate([keys[:1], mixed(keys[:-1] * _U64(3) + hashes[1:])])
        yield keys, place >= length - 1


def held_out() -> Column:
    """Whether a document is kept from training: one of ten, by its doc_id (a null id counts as '')."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0


def bitmap(table: DataFrame) -> np.ndarray:
    """Words of 64 bits, one chosen by each key of ``table``, in which the key sets three bits.

    There are some sixteen bits or more for one key. Few other keys find all of theirs set.
    """
    bits = min(max(table.count().bit_length() + 4, PLACE_BITS[0]), PLACE_BITS[1])
    own = F.expr(" | ".join(f"shiftleft(1L, cast(shiftright(key, {k}) & 63 as int))" for k in KEY_BITS))
    found = table.groupBy(F.shiftrightunsigned("key", 64 + 6 - bits).alias("at")).agg(F.bit_or(own).alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return out.view(_U64)


def _maybe(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in the table of a bitmap."""
    own = reduce(np.bitwise_or, (_U64(1) << (keys >> _U64(k) & _U64(63)) for k in KEY_BITS))
    return bits[keys >> _U64(64 + 1 - len(bits).bit_length())] & own == own


def _summed(keys: np.ndarray, n: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """One row for each key: the sum of ``n``, and the other columns, which are the same for equal keys."""
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[begins], np.add.reduceat(n[order], begins) if len(keys) else n, *(x[order[begins]] for x in others)


def _gathered(texts: DataFrame, draw: Callable, schema: str, least: int = 1) -> DataFrame:
    """What ``draw`` takes from the tokens of each slice (keys, n and other columns), with one row for each key.

    Equal keys are summed within a task and then within groups of neighbouring keys, which travel as lists. Keys
    with a sum below ``least`` are left out.
    """
    names = [c.split()[0] for c in schema.split(", ")]
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shift = _U64(64 - max(1, (size // GROUP_BYTES).bit_length()))

    def lists_of(parts):
        keys, *others = _summed(*map(np.concatenate, zip(*parts)))
        group = keys >> shift
        begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(keys) else np.zeros(0, np.int64)
        ends = pa.array(np.append(begins, len(keys)), pa.int32())
        columns = [pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(c).view(np.int64))) for c in (keys, *others)]
        return pa.RecordBatch.from_arrays([pa.array(group[begins].view(np.int64)), *columns], ["group", *names])

    def run(batches):
        parts, size = [], 0
        for batch in batches:
            for hashes, begins in tokens(batch.column(0)):
                for columns in draw(hashes, begins):
                    parts.append(columns)
                    size += len(columns[0])
                if size >= GATHERED:
                    yield lists_of(parts)
                    parts, size = [], 0
        if parts:
            yield lists_of(parts)

    def together(parts):
        keys, *others = _summed(*map(np.concatenate, zip(*parts)))
        enough = others[0] >= least
        return pa.RecordBatch.from_arrays([pa.array(c[enough].view(np.int64)) for c in (keys, *others)], names)

    def join(batches):
        parts, current = [], None
        for batch in batches:
            groups, lists = batch.column(0).to_pylist(), batch.columns[1:]
            for k, group in enumerate(groups):
                if parts and group != current:
                    yield together(parts)
                    parts = []
                current = group
                key, *others = (c[k].values.to_numpy() for c in lists)
                parts.append((key.view(_U64), *others))
        if parts:
            yield together(parts)

    lists = "group long, " + schema.replace(" long", " array<long>")
    return texts.mapInArrow(run, lists).repartition("group").sortWithinPartitions("group").mapInArrow(join, schema)


def _counted(texts: DataFrame, length: int, shorter: DataFrame | None = None) -> DataFrame:
    """Occurrences n of all runs of this length, with their context (all but the last word) and suffix (all but the first).

    ``shorter`` holds the frequent runs of one word less. A run can't be frequent unless both of those in it
    are, so most others aren't counted, and only those seen ``LEAST_COUNT`` times or more are returned.
    """
    if shorter is None:
        every = lambda hashes, begins: [(hashes, np.ones(len(hashes), np.int64))]
        return _gathered(texts, every, "key long, n long")
    shared = texts.sparkSession.sparkContext.broadcast(bitmap(shorter))

    def draw(hashes, begins):
        *_, (before, whole), (keys, inside) = runs(hashes, begins, length)
        likely = whole & _maybe(shared.value, before)
        at = np.flatnonzero(inside & likely & np.concatenate([[False], likely[:-1]]))
        yield keys[at], np.ones(len(at), np.int64), before[at - 1].view(np.int64), before[at].view(np.int64)

    return _gathered(texts, draw, "key long, n long, context long, suffix long", LEAST_COUNT)


def _level(runs_of: DataFrame, odds: DataFrame, stored: Callable) -> tuple[DataFrame, DataFrame]:
    """Runs of one length with their odds, and the contexts that stay.

    ``odds`` has the log10 odds of the last word of each run that is one word shorter; ``stored`` stores a table.
    """
    p = F.col("n") / (F.col("size") + PRIOR)
    lower = odds.select(F.col("key").alias("suffix"), F.col("odds").alias("lower"))
    level = stored(runs_of.join(lower, "suffix").select("key", "context", "n", "size", "lower", F.log10(p).alias("own")), "level")
    sums = level.groupBy("context").agg(
        F.max("size").alias("size"), F.sum("n").alias("listed_n"), F.sum(F.pow(F.lit(10.0), "own")).alias("listed"),
        F.sum(F.pow(F.lit(10.0), "lower")).alias("below"), F.sum(F.col("n") * (F.col("own") - F.col("lower"))).alias("gain"))
    rest = lambda c: F.greatest(1 - F.col(c), F.lit(1e-12))
    backoff = F.log10(rest("listed") / rest("below"))
    gain = (F.col("gain") + (F.col("size") - F.col("listed_n")) * F.col("backoff")) * float(np.log2(10))
    contexts = stored(sums.withColumn("backoff", backoff).where(gain >= LEAST_GAIN).select("context", "size", "backoff"), "contexts")
    return level.join(contexts.drop("size"), "context", "left"), contexts


def fit(texts: DataFrame, depth: int = DEPTH) -> tuple[DataFrame, int, float]:
    """The tree of all ``texts`` (one column), their number of tokens, and the log10 odds of an unseen word.

    The tree is a stored table: the key of each run, its occurrences n, whether it is a known word (1 or 0), and
    what it adds to the score under word shares alone (base) and under the tree (value).
    """
    with passing_tables(texts.sparkSession) as passing:
        tree, total, unseen = _tree(texts, depth, passing)
        return stored(tree, "tree"), total, unseen


def _tree(texts: DataFrame, depth: int, stored: Callable) -> tuple[DataFrame, int, float]:
    """As :func:`fit`, from tables that ``stored`` stores."""
    start = int(START.view(np.int64))
    vocabulary = stored(_counted(texts, 1), "vocabulary")
    total, distinct = vocabulary.where(F.col("key") != start).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    unseen = float(np.log10(0.1 / (total + 0.1 * (distinct + 1))))
    often = F.col("n") >= LEAST_COUNT
    is_word = F.col("key") != start
    above = F.when(is_word, F.log10((F.col("n") + 0.1) / 0.1)).otherwise(0.0)
    parts = [vocabulary.select("key", "n", is_word.cast("long").alias("known"), above.alias("base"), above.alias("value"))]
    if depth and total:
        # One length after the other, as frequent runs consist of frequent ones.
        levels = [vocabulary.where(often)]
        for length in range(2, depth + 2):
            levels.append(stored(_counted(texts, length, levels[-1]), "runs"))
        odds = vocabulary.select("key", (above + unseen).alias("odds"))
        added = lambda df, key, n, value: df.select(
            F.col(key).alias("key"), F.col(n).alias("n"), F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), value.alias("value"))
        for length in range(2, depth + 2):
            sizes = levels[length - 2].select(F.col("key").alias("context"), F.col("n").alias("size"))
            level, contexts = _level(levels[length - 1].join(sizes, "context"), odds, stored)
            parts.append(added(contexts, "context", "size", F.col("backoff")))
            parts.append(added(level.where("backoff is not null"), "key", "n", F.col("own") - F.col("lower") - F.col("backoff")))
            odds = level.select("key", F.when(F.col("backoff").isNull(), F.col("lower")).otherwise(F.col("own")).alias("odds"))
            odds = stored(odds, "odds") if length <= depth else odds
    tree = reduce(DataFrame.union, parts).groupBy("key").agg(
        F.max("n").alias("n"), *(F.sum(c).alias(c) for c in ("known", "base", "value")))
    return tree, total, unseen


def _most_frequent(tree: DataFrame) -> tuple[np.ndarray, ...]:
    """The most frequent runs, ``SHARED`` at most: which of them is in each slot, and their keys, known, base and value.

    The first bits of a key choose its slot, which the most frequent of its runs takes.
    """
    step = F.floor(F.log2("n") * 8)
    least, size = float("inf"), 0
    # One row for each eighth of a doubling reaches the driver.
    for at, n in sorted(tree.groupBy(step).count().collect(), reverse=True):
        size += n
        if size > SHARED:
            break
        least = at
    table = tree.where(step >= F.lit(least)).select("n", "key", "known", "base", "value").toArrow()
    n, keys, *others = (table.column(c).to_numpy() for c in table.column_names)
    order = np.argsort(n, kind="stable")
    keys = keys.view(_U64)[order]
    slots = np.zeros(4 << len(keys).bit_length(), np.int32)
    slots[_slot(slots, keys)] = np.arange(len(keys))
    return slots, keys, *(x[order] for x in others)


def _slot(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return keys >> _U64(64 + 1 - len(slots).bit_length())


def score(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Learn from the documents that aren't held out, and score all.

    Returns a row for each document: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 odds under word shares alone) and score (under the tree). A null text
    is empty and has one token, its end. Repeated rows each get a row. Without training documents all
    words are unknown. An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    tree, total, unseen = fit(docs.where(~held_out()).select("text"), depth)
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((_most_frequent(tree), bitmap(tree)))

    @F.arrow_udf("struct<n_tokens:long,known:long,base:double,value:double,others:array<long>>")
    def run(texts: pa.Array) -> pa.Array:
        (slots, table, *columns), bits = shared.value
        parts = []
        for hashes, begins in tokens(texts):
            n = len(begins) - 1
            owner = np.repeat(np.arange(n), np.diff(begins))
            found = [(keys[at], owner[at]) for keys, inside in runs(hashes, begins, depth + 1)
                     if len(at := np.flatnonzero(inside & _maybe(bits, keys)))]
            keys, owner = map(np.concatenate, zip((hashes[:0], owner[:0]), *found))
            at = slots[_slot(slots, keys)]
            here = table[at] == keys if len(table) else np.zeros(len(keys), bool)
            sums = [np.bincount(owner[here], c[at[here]], n) for c in columns]
            # The rest goes by text, to be looked up by a join.
            order = np.argsort(owner[~here], kind="stable")
            parts.append((np.diff(begins) - 1, *sums, np.bincount(owner[~here], minlength=n), keys[~here][order].view(np.int64)))
        n, known, base, value, others, keys = map(np.concatenate, zip(*parts))
        offsets = np.concatenate([[0], np.cumsum(others)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(n), pa.array(known.astype(np.int64)), pa.array(base), pa.array(value), pa.ListArray.from_arrays(offsets, pa.array(keys))],
            ["n_tokens", "known", "base", "value", "others"])

    first = stored(docs.select(
        "doc_id", held_out().alias("held_out"), F.monotonically_increasing_id().alias("row"), run(F.col("text")).alias("s"),
    ).select("doc_id", "held_out", "row", "s.*"), "scores")
    names = ("known", "base", "value")
    # Keys of the tree are distinct and evenly spread, so hashing them saves sorting all lookups.
    looked_up = first.select("row", F.explode("others").alias("key")).join(tree.hint("shuffle_hash"), "key")
    more = looked_up.groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in names))
    known, base, value = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in names)
    least = F.col("n_tokens") * unseen
    return first.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (least + base).alias("base_score"), (least + value).alias("score"))
