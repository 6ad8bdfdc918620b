"""Importance resampling of documents towards trusted ones, by hashed n-gram models.

Two generative models are multinomials over hashed words and word pairs: one of trusted documents,
one of all. The log ratio of what they give a document is its importance weight. With Gumbel noise
added to the weights, the k largest are a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinrich.llm.storage import numbered, stored
from vinrich.llm.words import mixed, slices, windows, word_hashes

BUCKETS = 1 << 18
#: Trusted documents that the target model is fitted on, at most; drawn by a hash of their ids.
TRUSTED = 50_000
SMOOTHING = 1.0
#: Standard deviations by which the two counts of a bucket must differ to matter.
DEVIATIONS = 5.0
#: A document counts as likely if its text is at most a hundred times likelier among all documents.
LEAST_WEIGHT = -2.0


def _ngrams(texts: pa.Array):
    """For each slice: the buckets of all words and pairs, and the text that each belongs to."""
    for first, last, data, ends in slices(texts):
        hashes, begins = word_hashes(data, ends)
        owner = np.repeat(np.arange(first, last), np.diff(begins))
        inside = owner[1:] == owner[:-1]
        both = np.concatenate([hashes, windows(hashes, 2)[inside]])
        yield (mixed(both) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[1:][inside]])


def _counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of each bucket in all texts. Each task sends one row of fixed size."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _ in _ngrams(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    # At most BUCKETS rows reach the driver.
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """log10 P(bucket | trusted) - log10 P(bucket | all), or 0 where the counts may differ by chance.

    Without that, words that only one untrusted document has would speak against it.
    """
    scale = target.sum() / max(raw.sum(), 1)
    due = raw * scale
    sure = np.abs(target - due) >= DEVIATIONS * np.sqrt(due * (1 + scale) + SMOOTHING)
    return np.where(sure, np.log10(target + SMOOTHING) - np.log10(due + SMOOTHING), 0.0)


def importance(docs: DataFrame, labels: DataFrame) -> Column:
    """Log importance weight of column ``text``: log10 P(text | trusted) - log10 P(text | all).

    ``labels`` has doc_id and trusted (boolean). The trusted model is fitted on ``TRUSTED`` documents at
    most, the other on all of ``docs``. A text without words weighs 0.
    """
    chosen = labels.where("trusted").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED)
    ratio = log_ratios(
        _counts(docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")), _counts(docs.select("text")))
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        total = np.zeros(len(texts))
        for buckets, owner in _ngrams(texts):
            total += np.bincount(owner, shared.value[buckets], len(texts))
        return pa.array(total)

    return weigh(F.col("text"))


def gumbel(seed: int) -> Column:
    """Gumbel noise that is fixed by the seed, the doc_id and the text."""
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(u))


def sampling_keys(docs: DataFrame, labels: DataFrame, seed: int = 0) -> tuple[DataFrame, Column]:
    """The stored keys of all documents (doc_id, weight, key), and the key as a column of ``docs``."""
    weight = importance(docs, labels)
    key = weight * float(np.log(10)) + gumbel(seed)
    return stored(docs.select("doc_id", weight.alias("weight"), key.alias("key")), "weights"), key


def cut(keys: DataFrame, k: int | None = None) -> float:
    """The k-th largest key; by default, k is the number of documents that weigh ``LEAST_WEIGHT`` or more."""
    k = keys.where(F.col("weight") >= LEAST_WEIGHT).count() if k is None else k
    if k < 1:
        return float("inf")
    placed = numbered(keys.select("key"), [F.col("key").desc()], "place")
    found = placed.where(F.col("place") <= k - 1).agg(F.min("key")).first()[0]
    return float("-inf") if found is None else found


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """A row for each document: doc_id, weight, key and kept (its key is among the k largest).

    Equal rows get equal keys and are kept or dropped together. Null and empty texts weigh 0 and are
    judged by noise alone. Without trusted documents all weights reflect the smoothing only. Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    keys, _ = sampling_keys(docs, labels, seed)
    return keys.withColumn("kept", F.col("key") >= F.lit(cut(keys, k)))


def keep_sampled(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` keeps, with their columns as they are."""
    keys, key = sampling_keys(docs, labels, seed)
    return docs.where(key >= F.lit(cut(keys, k)))
