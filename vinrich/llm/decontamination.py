r"""Find benchmark passages in documents with one automaton over normalised windows.

Texts are lower-cased (A-Z) and reduced to words of digits, letters a-z and characters beyond ASCII,
joined by single spaces. A window is a run of ten words of a benchmark item, or the whole item if it
is shorter. An Aho-Corasick automaton over all windows reads each document once; only where a window
occurs are its words mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import cached_property
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 10
#: Characters of windows that one automaton may hold; a larger benchmark is scanned in several blocks.
BLOCK_CHARS = 32_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_LOWER = {upper: upper + 32 for upper in range(65, 91)}
_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])
_FOUND_DDL = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:long,end:long>>>"


def words_of(text: str | None) -> list[bytes]:
    """Normalised words, as UTF-8."""
    return (text or "").encode().translate(_PLAIN).split()


def windows_of(text: str | None, width: int = WIDTH) -> set[str]:
    """Windows as the automaton reads them: bytes as characters, with a space at either end."""
    words = words_of(text)
    return {_joined(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def _joined(words: list[bytes]) -> str:
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _blocks(items: DataFrame, width: int, block_chars: int):
    """Lists of (item id, text) whose windows fit one automaton, streamed from the table."""
    block, size = [], 0
    for item in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        new = width * len((item.text or "").encode())
        if block and size + new > block_chars:
            yield block
            block, size = [], 0
        block.append(tuple(item))
        size += new
    yield block


class Windows:
    """The windows of a block of items. Each worker builds the automaton when it first needs it."""

    def __init__(self, items: list[tuple[str, str]], width: int) -> None:
        self.items, self.width = items, width

    def build(self) -> ahocorasick.Automaton:
        """An automaton that gives the length and the items of every window."""
        owners: dict[str, list[str]] = {}
        for item, text in self.items:
            for window in windows_of(text, self.width):
                owners.setdefault(window, []).append(item)
        found = ahocorasick.Automaton()
        for window, items in owners.items():
            found.add_word(window, (len(window), items))
        found.make_automaton()
        return found

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        return self.build()


def _found(text: str, words: list[bytes], hits: list[tuple[int, int]], items: set[str]) -> dict:
    """Map places in the joined words to words, and these to offsets in the text."""
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    hit = set()
    for first, last in hits:
        hit.update(range(bisect_left(starts, first), bisect_left(starts, last)))
    spans: list[dict] = []
    if hit:
        lowered = text.translate(_LOWER)
        for k, word in enumerate(WORD.finditer(lowered)):
            if k in hit and k - 1 in hit:
                spans[-1]["end"] = word.end()
            elif k in hit:
                spans.append({"start": word.start(), "end": word.end()})
    return {"n_words": len(words), "n_hit": len(hit), "items": sorted(items - {None}), "spans": spans}


def benchmark_hits(text: Column, benchmark: DataFrame, width: int = WIDTH, block_chars: int = BLOCK_CHARS) -> Column:
    """What of ``benchmark`` (item_id, text) occurs in a text.

    A struct of n_words, n_hit (words inside any occurring window), items (sorted ids, as strings, of
    items with an occurring window) and spans (start and end of each run of hit words, in characters
    of the original text). A null text has no words, an item without words no windows; hits of an item
    without an id count, but name no item. Repeated items count once.

    The benchmark is shared with the workers in blocks of bounded size. Up to ``block_chars``, one
    automaton serves all; beyond, each batch of texts is read with one block after the other.
    """
    sc = benchmark.sparkSession.sparkContext
    shared = [sc.broadcast(Windows(b, width)) for b in _blocks(benchmark, width, block_chars)]

    @F.arrow_udf(_FOUND_DDL)
    def run(texts: pa.Array) -> pa.Array:
        hits = [[] for _ in texts]
        items = [set() for _ in texts]
        for block in shared:
            automaton = block.value.automaton if len(shared) == 1 else block.value.build()
            for k, text in enumerate(texts):
                words = words_of(text.as_py())
                if words and len(automaton):
                    for end, (length, owners) in automaton.iter(_joined(words)):
                        hits[k].append((end - length + 1, end))
                        items[k].update(owners)
        found = (_found(t.as_py() or "", words_of(t.as_py()), h, i) for t, h, i in zip(texts, hits, items))
        return pa.array(found, _FOUND)

    return run(text)


def leaked(text: Column, benchmark: DataFrame, width: int = WIDTH) -> Column:
    """Whether a text gives away part of ``benchmark`` (item_id, text).

    It does if it holds a window of ``width`` words. Items shorter than that, such as a one-word answer,
    also occur in ordinary texts, so they count only if they make up most of the text.
    """
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    found = benchmark_hits(text, benchmark.where(n_words >= width), width).n_hit > 0
    short = benchmark.where(n_words.between(1, width - 1))
    if short.isEmpty():
        return found
    hits = benchmark_hits(text, short, width)
    return found | (2 * hits.n_hit > hits.n_words)
