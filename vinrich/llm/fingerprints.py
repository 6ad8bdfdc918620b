"""Fingerprints of documents: all shingle hashes below a fixed share of their range.

Whatever the lengths of two texts, the same shingles are retained in both, so the share of one text that
another contains can be estimated even if one is much longer. Besides, the ``LEAST`` smallest hashes are
always retained, which makes fingerprints of short texts exact. A fingerprint is the list of its hashes in
order, in hexadecimal; that of several texts together (:func:`merged`) is made from theirs alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vinrich.llm.expressions import let
from vinrich.llm.words import slices, windows, word_hashes

#: Words in a shingle.
SHINGLE = 5
#: Hashes of 48 bits below this bound are retained: one of eight.
BOUND = 1 << 45
#: Smallest hashes that are retained in any case.
LEAST = 64


def _packed(hashes: np.ndarray) -> str:
    """What a fingerprint retains of these hashes."""
    hashes = np.unique(hashes >> np.uint64(16))
    return ",".join(map("{:012x}".format, hashes[: max(LEAST, int(np.searchsorted(hashes, np.uint64(BOUND))))].tolist()))


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text.

    Words are separated by spaces and the control characters 9 to 13, and A-Z count as a-z. A text of fewer
    than ``SHINGLE`` words is one shingle. Texts without words, null ones too, have an empty fingerprint.
    """
    out = []
    for first, last, data, ends in slices(texts):
        words, begins = word_hashes(data, ends)
        shingles = windows(words, SHINGLE)
        for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
            short = 0 < end - begin < SHINGLE
            out.append(_packed(windows(words[begin:end], end - begin) if short else shingles[begin : max(end - SHINGLE + 1, begin)]))
    # Workers stay after a stage; they shouldn't keep its memory.
    pa.default_memory_pool().release_unused()
    return pa.array(out, pa.string())


def _hashes(fingerprint: Column) -> Column:
    return F.array_remove(F.split(fingerprint, ","), "")


def _retained(hashes: Column) -> Column:
    """``hashes``, which are sorted and distinct, without those that a fingerprint leaves out."""
    return F.filter(hashes, lambda h, i: (i < LEAST) | (h < f"{BOUND:012x}"))


def merged(fingerprints: Column) -> Column:
    """The fingerprint of several texts together, from an array of theirs."""
    return F.array_join(_retained(F.array_sort(F.array_distinct(F.flatten(F.transform(fingerprints, _hashes))))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the shorter text's shingles that the other text has, from 0 to 1.

    Two empty fingerprints are alike. If a short text has no hash that a long one would have retained, it is 0.
    """
    # Up to here a fingerprint has all hashes; fewer than the least number are all there are.
    complete = lambda x: F.when(F.size(x) < LEAST, "g").otherwise(F.greatest(F.element_at(x, -1), F.lit(f"{BOUND - 1:012x}")))

    def share(s: Column) -> Column:
        x, y = (F.filter(c, lambda h: h <= s.upto) for c in (s.x, s.y))
        return F.coalesce(F.try_divide(F.size(F.array_intersect(x, y)), F.least(F.size(x), F.size(y))), F.lit(0.0))

    bounded = lambda s: let(share, x=s.x, y=s.y, upto=F.least(complete(s.x), complete(s.y)))
    return F.when((a == "") & (b == ""), 1.0).otherwise(let(bounded, x=_hashes(a), y=_hashes(b)))
