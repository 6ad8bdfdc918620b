"""A trie of conversations: every distinct opening of one or more of them is a node.

Conversations are dealt into shards by the order of their turns, so that those with a common opening lie
together, equal ones by conv_id. A shard sorts its turn ids as padded matrices, a few turns wide at a
time. Where a turn differs from the row before, all later ones do as well, and a node starts. What a node
reports is a sum (or the least) over its rows, taken at every depth at once per shard.

Only nodes on the edge between two shards have rows in both. Every row counts what it has in common with
the row before it, across shards too, so the parts of such a node are simply added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinrich.llm.storage import stored
from vinrich.workspace import scratch_root

#: Turns in a shard, about, and columns of a padded matrix.
SHARD_TURNS, WIDTH = 1 << 19, 8
#: Members that one row of an edge node lists, at most.
LISTED = 512
#: Stands where a conversation has ended; comes before all turn ids.
PAD = np.iinfo(np.int64).min
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SCHEMA = (
    "edge binary, parent_edge binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, ends array<long>")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as conv_id, ids (two longs for each turn) and sizes (characters of each text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # An odd second half never equals the padding.
    one = F.struct(
        "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).bitwiseOR(F.lit(1)).alias("b"),
        F.length(text).alias("size"))
    listed = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        listed = known.join(listed, "conv_id", "full")
    turns = F.coalesce("turns", F.array().cast("array<struct<turn:long,a:long,b:long,size:int>>"))
    return listed.select(
        "conv_id", F.flatten(F.transform(turns, lambda t: F.array(t.a, t.b))).alias("ids"), F.transform(turns, lambda t: t["size"]).alias("sizes"))


def _common(a: Column, b: Column) -> Column:
    """How many first turns two conversations share; -1 if one of them is null."""
    first = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.coalesce(F.floor(F.when(first == 0, F.size(a)).otherwise(first - 1) / 2), F.lit(-1))


def sharded(convs: DataFrame) -> DataFrame:
    """``convs`` in shards, with what the first and last row of the shard share with the neighbouring shard."""
    scratch_root(convs.sparkSession)
    turns = convs.agg(F.coalesce(F.sum(F.size("sizes") + 1), F.lit(0))).first()[0]
    dealt = convs.repartitionByRange(turns // SHARD_TURNS + 1, "ids", "conv_id").withColumn("shard", F.spark_partition_id()).checkpoint()
    row = F.struct("ids", "conv_id")
    by_shard = Window.orderBy("shard")
    # Two rows for each shard, so this window and the broadcast are bounded by the number of shards.
    ends = dealt.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    edges = ends.select(
        "shard", _common(F.lag("last.ids").over(by_shard), F.col("first.ids")).alias("before"),
        _common(F.col("last.ids"), F.lead("first.ids").over(by_shard)).alias("after"))
    return dealt.join(F.broadcast(edges), "shard").select("conv_id", "ids", "sizes", "before", "after")


def in_order(conv: np.ndarray, ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows by turns, then conv_id, and how many first turns each shares with the row before (0 for the first)."""
    length = np.diff(begins)
    order = np.argsort(conv, kind="stable")
    common = np.zeros(len(conv), np.int64)
    # Places that hold rows which the columns so far don't tell apart, and the group of such rows.
    tied, group, at = np.arange(len(conv)), np.zeros(len(conv), np.int64), 0
    while len(tied):
        rows = order[tied]
        columns = at + np.arange(WIDTH)
        cells = np.full((len(rows), WIDTH, 2), PAD)
        here = columns < length[rows, None]
        cells[here] = ids[(begins[rows, None] + columns)[here]]
        cells = cells.reshape(len(rows), -1)
        sort = np.lexsort((*cells.T[::-1], group))
        order[tied], cells = rows[sort], cells[sort]
        changed = np.logical_or.accumulate(cells[1:] != cells[:-1], axis=1)[:, 1::2]
        same = WIDTH - changed.sum(axis=1)
        inside = group[1:] == group[:-1]
        common[tied[1:][inside]] = at + same[inside]
        still = inside & (same == WIDTH)
        again = (np.append(still, False) | np.insert(still, 0, False)) & (length[order[tied]] >= at + WIDTH)
        group = np.cumsum(np.insert(~still, 0, True))
        tied, group, at = tied[again], group[again], at + WIDTH
    return order, np.minimum(common, length[order])


def _paths(ids: np.ndarray, depth: int) -> list[bytes]:
    """A name for each of the first openings of a conversation, from none of its turns up to ``depth``."""
    digest, names = hashlib.blake2b(digest_size=16), []
    for k in range(depth + 1):
        names.append(digest.digest())
        digest.update(ids[k : k + 1].tobytes())
    return names


def digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def nodes_of(conv: np.ndarray, ids: np.ndarray, sizes: np.ndarray, begins: np.ndarray, before: int, after: int) -> Iterator[tuple]:
    """Columns of the nodes of one shard, a depth at a time."""
    order, common = in_order(conv, ids, begins)
    common[0] = before
    conv, begin, length = conv[order], begins[order], np.diff(begins)[order]
    left, right = (_paths(ids[b : b + d], d) if d >= 0 else [] for b, d in ((begin[0], before), (begin[-1], after)))
    last_of_leaf = np.append(common[1:], after) < length
    total = np.insert(np.cumsum(sizes), 0, 0)
    shared = total[begin + np.maximum(common, 0)]
    rows, none = np.arange(len(conv)), digest(conv[:0])
    above = None
    for depth in range(length.max() + 1):
        rows = rows[length[rows] >= depth]
        new = common[rows] < depth
        new[0] = True
        starts = np.flatnonzero(new)
        add = lambda x: np.add.reduceat(x.astype(np.int64), starts)
        smallest = np.minimum.reduceat(conv[rows], starts)
        edge = np.full(len(starts), None, object)
        if depth < len(left):
            edge[0] = left[depth]
        if depth < len(right):
            edge[-1] = right[depth]
        if above is None:
            parent, parent_edge = np.full(len(starts), None, object), np.full(len(starts), None, object)
        else:
            at = np.searchsorted(above[0], rows[starts], "right") - 1
            parent, parent_edge = above[1][at].astype(object), above[2][at]
        here, last = add(length[rows] == depth), max(depth - 1, 0)
        # Members that end here come first, by conv_id.
        ends = [conv[rows[s : s + n]] for s, n in zip(starts, here)]
        saved = np.where(common[rows] > last, shared[rows] - total[begin[rows] + last], 0)
        yield (
            edge, parent_edge, np.full(len(starts), depth), smallest, parent, np.diff(np.append(starts, len(rows))),
            add((length[rows] > depth) & (common[rows] <= depth)), add(last_of_leaf[rows]), add(saved),
            [None if e else none if not len(x) else digest(x) for e, x in zip(edge, ends)], [x if e else None for e, x in zip(edge, ends)])
        above = rows[starts], smallest, edge


def _split_ends(columns: tuple) -> Iterator[tuple]:
    """The rows of some nodes; members of edge nodes beyond ``LISTED`` follow in rows that add nothing else."""
    for row in zip(*(c.tolist() if isinstance(c, np.ndarray) else c for c in columns)):
        ends = row[-1]
        yield *row[:-1], None if ends is None else ends[:LISTED]
        if ends is not None:
            for at in range(LISTED, len(ends), LISTED):
                yield *row[:5], 0, 0, 0, 0, None, ends[at : at + LISTED]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    conv, ids, sizes, before, after = (table.column(c).combine_chunks() for c in table.column_names)
    begins = np.insert(np.cumsum(sizes.value_lengths().to_numpy(zero_copy_only=False)), 0, 0)
    flat = ids.flatten().to_numpy().reshape(-1, 2), sizes.flatten().to_numpy().astype(np.int64)
    schema = pa.schema(list(zip(
        [c.split()[0] for c in _SCHEMA.split(", ")],
        [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.list_(pa.int64())])))
    held = []
    for columns in nodes_of(conv.to_numpy(), *flat, begins, before[0].as_py(), after[0].as_py()):
        for row in _split_ends(columns):
            held.append(row)
            if len(held) == 1 << 14:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each edge node; its lists come in order, and only one is held at a time."""
    edge, running = None, None
    out = lambda: pa.RecordBatch.from_arrays([pa.array([edge], pa.binary()), pa.array([running.hexdigest()])], ["edge", "ends_sha256"])
    for batch in batches:
        for name, ends in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = ",".join(map(str, ends.values.to_numpy().tolist())).encode()
            if name == edge:
                running.update(b"," + text)
            else:
                if running:
                    yield out()
                edge, running = name, hashlib.sha256(text)
    if running:
        yield out()


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text), a row for each node.

    The root has depth 0, and the node of an opening of d turns depth d. Columns: conv_id (the smallest of the
    node's conversations), depth, parent_conv_id (that of the parent; null for the root), n_convs, n_children,
    n_leaves (nodes without children in the subtree, itself included), saved_tokens (characters that
    storing the subtree's openings once saves), ends_sha256 (digest of the conv_ids that end here, in order).

    Turns go by number, null first; those of equal number by a hash of role and text, repeated rows too.
    A null role or text is empty. Turns without a conv_id belong to no conversation and are left out.
    ``conversations`` (conv_id) may name conversations without turns, which end at the root. Without any
    conversation there is no node. Other columns are ignored.
    """
    convs = stored(sequences(turns, conversations), "sequences")
    nodes = stored(sharded(convs).mapInArrow(_solve, _SCHEMA), "nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    parts = nodes.where("edge is not null")
    listed = parts.where(F.size("ends") > 0).select("edge", "ends").repartition("edge").sortWithinPartitions("edge", F.col("ends")[0])
    ends = listed.mapInArrow(_digests, "edge binary, ends_sha256 string")
    whole = parts.groupBy("edge", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent_edge").alias("parent_edge"), *(F.sum(c).alias(c) for c in _SUMS)).join(ends, "edge", "left")
    whole = stored(whole.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "edge-nodes")
    parents = whole.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("edge is null")
    below = inner.where("parent_edge is not null").drop("parent_conv_id").join(parents, "parent_edge")
    return (
        inner.where("parent_edge is null").select(columns)
        .union(below.select(columns))
        .union(whole.join(parents, "parent_edge", "left").select(columns)))
