r"""Byte-level BPE: encode each distinct word once, and bring its ids back to where it stands.

A text is split into pre-tokens ("words" here) by the vocabulary's pattern; the ids of a text are those of
its words in order. Documents are taken in blocks of bounded size. In a block, every position of a text
holds the number of its word in the block's list of distinct words, and that takes the text's place. The
lists of all blocks are brought together by word, each distinct word of the table is encoded once, and
its ids return to the blocks, where they are put at the word's positions. Texts never move between tasks.

Decoding looks ids up in the vocabulary's table of bytes.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType

from vinrich.llm.storage import stored, stored_alone

#: Pre-tokens of the vocabulary. White space is spelled out, as libraries differ in what \s means.
_SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Bytes of text in a block, about; a longer text forms a block of its own.
BLOCK_BYTES = 32 << 20
#: Tokens that are handled at once when texts are put together, about.
AT_ONCE = 1 << 19
#: Numbers that are packed at once; a multiple of eight, so that their bits fill whole bytes.
PACKED = 1 << 16


class Vocabulary:
    """Ranks of a byte-level vocabulary, as its file lists them: a token in base 64 and its id a line."""

    def __init__(self, lines: bytes) -> None:
        self.lines = lines

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as file:
            return cls(file.read())

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.lines.splitlines())}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        # Words come split already, so each is taken whole.
        return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each id, from 0; null where there is none."""
        out = [None] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            out[rank] = token
        return pa.array(out, pa.large_binary())


def _ends(lists: pa.Array) -> np.ndarray:
    """Ends of the lists in their joined values, with a leading zero; a null list is empty."""
    return np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, each in as many bits as it needs: the widths, compressed, and the bits of each width."""
    plus = numbers.astype(np.int32) + 1
    widths = np.zeros(len(plus), np.uint8)
    for w in range(1, int(plus.max(initial=1)).bit_length()):
        widths += plus >= 1 << w
    bits = []
    for w in range(1, int(widths.max(initial=0)) + 1):
        values = plus[widths == w]
        for at in range(0, len(values), PACKED):
            bits.append(np.packbits((values[at : at + PACKED, None] >> np.arange(w, dtype=np.int32) & 1).astype(bool)).tobytes())
    head = pa.compress(widths.tobytes(), "zstd", asbytes=True)
    return np.array([len(numbers), len(head)], np.int64).tobytes() + head + b"".join(bits)


def _unpacked(packed: bytes) -> np.ndarray:
    size, head = np.frombuffer(packed[:16], np.int64).tolist()
    widths = np.frombuffer(pa.decompress(packed[16 : 16 + head], size, "zstd", asbytes=True), np.uint8)
    out, at = np.zeros(size, np.int32), 16 + head
    for w in range(1, int(widths.max(initial=0)) + 1):
        places = np.flatnonzero(widths == w)
        for k in range(0, len(places), PACKED):
            here = places[k : k + PACKED]
            end = at + -(-len(here) * w // 8)
            bits = np.unpackbits(np.frombuffer(packed, np.uint8, end - at, at), count=len(here) * w).reshape(-1, w)
            out[here] = (bits @ (1 << np.arange(w, dtype=np.int32))) + (1 << w) - 1
            at = end
    return out


def _portions(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``AT_ONCE`` tokens together."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)])


def _number_words(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row for each block: its documents, words in each text, word numbers of all texts, and distinct words."""
    split, block = regex.compile(PATTERN).findall, TaskContext.get().partitionId() << 33
    for batch in batches:
        texts = batch.column(1)
        at = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // block_bytes
        cuts = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), len(batch)]
        for first, last in zip(cuts, cuts[1:]):
            # A word that isn't there yet gets the next number.
            number = defaultdict()
            number.default_factory = number.__len__
            found = [np.fromiter(map(number.__getitem__, split(t.as_py() or "")), np.int32) for t in texts[first:last]]
            sizes, found = np.array([len(f) for f in found]), np.concatenate(found)
            # Frequent words get the small numbers.
            order = np.argsort(-np.bincount(found, minlength=len(number)), kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            words = pa.array(list(number), pa.string()).take(pa.array(order))
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), one(batch.column(0)[first:last]), pa.array([_packed(sizes)]), pa.array([_packed(rank[found])]), one(words)],
                ["block", "rows", "sizes", "numbers", "words"])
            block += 1
        # Workers stay after a stage; they shouldn't keep its memory.
        pa.default_memory_pool().release_unused()


def _many(batches: Iterator[pa.RecordBatch], least: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``least`` or more, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= least:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _encode_words(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of all words, gathered by block. Equal words follow each other, so only the last may go on in the next batch."""
        seam = {}
        for batch in _many(batches):
            coded = batch.column(2).dictionary_encode()
            words = coded.dictionary.to_pylist()
            ids = [seam[w] if w in seam else vocabulary.value.encoding.encode_ordinary(w) for w in words]
            seam = dict(zip(words[-1:], ids[-1:]))
            blocks = batch.column(0).to_numpy()
            order = np.lexsort((batch.column(1).to_numpy(), blocks))
            lists = pa.array(ids, pa.list_(pa.int32())).take(coded.indices.take(pa.array(order)))
            blocks, numbers, ends, flat = blocks[order], batch.column(1).to_numpy()[order], _ends(lists), lists.flatten().to_numpy()
            begins = np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1))
            parts = [(_packed(np.diff(ends[a : b + 1])), _packed(np.diff(numbers[a:b], prepend=0)), _packed(flat[ends[a] : ends[b]])) for a, b in zip(begins, [*begins[1:], len(blocks)])]
            yield pa.RecordBatch.from_arrays([pa.array(blocks[begins]), *map(pa.array, zip(*parts))], ["block", "sizes", "numbers", "ids"])

    return run


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.insert(np.cumsum(sizes), 0, 0), pa.int32()), pa.array(values))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of each text. All rows with the words of a block come before the one with its texts."""
    words = []
    for batch in batches:
        for k in range(len(batch)):
            sizes, numbers = (_unpacked(batch.column(c)[k].as_py()) for c in (1, 2))
            if batch.column(3)[k].is_valid:
                words.append((sizes, np.cumsum(numbers), _unpacked(batch.column(3)[k].as_py())))
                continue
            known = _lists(*map(np.concatenate, ([w[0] for w in words], [w[2] for w in words]))) if words else _lists([], np.zeros(0, np.int32))
            if words:
                known = known.take(pa.array(np.argsort(np.concatenate([w[1] for w in words]))))
            rows, words, begins = batch.column(4)[k].values, [], np.insert(np.cumsum(sizes), 0, 0)
            for first, last in _portions(sizes):
                by_position = known.take(pa.array(numbers[begins[first] : begins[last]]))
                ends = _ends(by_position)[begins[first : last + 1] - begins[first]]
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), by_position.flatten())
                yield pa.RecordBatch.from_arrays([*rows[first:last].flatten(), ids], [*(f.name for f in rows.type), "ids"])


def encode(docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The columns of ``docs`` but for text, and the token ids of each text, in a column ids (array of int).

    Ids are those of the ``tiktoken`` library without special tokens; :func:`decode` gives the texts back.
    Null and empty texts have no ids, repeated rows all stay, and an empty table gives an empty result. A
    column ids that ``docs`` has already is replaced. ``docs`` needs a column besides these two.
    """
    others = docs.drop("text", "ids")
    binary = BinaryType()
    schema = StructType().add("block", LongType()).add("rows", ArrayType(others.schema)).add("sizes", binary).add("numbers", binary)
    rows = docs.select(F.struct(*others.columns).alias("row"), "text")
    numbered = rows.mapInArrow(lambda batches: _number_words(batches, block_bytes), schema.add("words", ArrayType(StringType())))
    texts = stored(numbered, "word-numbers", "zstd")
    # A word has one row for each block that it occurs in, however frequent it is.
    words = texts.select("block", F.posexplode("words").alias("number", "word")).repartition("word").sortWithinPartitions("word")
    encoder = _encode_words(docs.sparkSession.sparkContext.broadcast(vocabulary))
    encoded = stored_alone(words.mapInArrow(encoder, "block long, sizes binary, numbers binary, ids binary"), "word-ids")
    both = encoded.withColumn("rows", F.lit(None).cast(ArrayType(others.schema))).unionByName(texts.drop("words"), allowMissingColumns=True)
    ordered = both.repartition("block").sortWithinPartitions("block", F.col("ids").isNull())
    return ordered.mapInArrow(_place, StructType([*others.schema, *StructType().add("ids", ArrayType(IntegerType()))]))


def decode(ids: Column, vocabulary: Vocabulary, docs: DataFrame) -> Column:
    """The bytes that a column of ``docs`` with token ids stands for; unknown ids raise an error."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def run(column: pa.Array) -> pa.Array:
        known, texts = shared.value.token_bytes, [pa.array([], pa.binary())]
        for first, last in _portions(np.diff(_ends(column))):
            lists = column[first:last]
            parts = known.take(lists.flatten())
            if parts.null_count:
                raise ValueError("an id isn't in the vocabulary")
            sizes = np.concatenate([[0], np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False))])
            ends = pa.array(sizes[_ends(lists)], pa.int64())
            texts.append(pa.Array.from_buffers(pa.large_binary(), len(lists), [None, ends.buffers()[1], parts.buffers()[2]]).cast(pa.binary()))
        return pa.concat_arrays(texts)

    return run(ids)
