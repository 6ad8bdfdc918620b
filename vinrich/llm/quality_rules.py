"""Text quality rules, and the likelihood of a text under a trusted model against a common one.

The rules count words, symbols, repeated lines and repeated word runs. The verdict on texts that pass
them is a log-likelihood ratio: words and word pairs are hashed into buckets, one multinomial over the
buckets is fitted on trusted documents and one on all, and a document is kept if its mean log ratio for
each n-gram reaches a fixed threshold. All of it runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinrich.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOL = "[#*$%&|<>]"
BUCKETS = 1 << 18
#: Trusted documents that the target model is fitted on, at most; drawn by a hash of their ids.
TRUSTED = 20_000
#: Standard deviations by which the two counts of a bucket must differ to matter.
DEVIATIONS = 4.0
#: Least mean of ln P(n-gram | trusted) - ln P(n-gram | all).
THRESHOLD = -0.06


def words(text: Column) -> Column:
    """Maximal runs of characters other than space and the control characters 9 to 13."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), F.lit(0))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return F.size(lines) - F.size(F.array_distinct(lines))


def _after(name: str, k: int) -> Column:
    """The array without its first ``k`` elements."""
    return F.slice(name, k + 1, F.greatest(F.size(name) - k, F.lit(0)))


def _ngrams(name: str) -> Column:
    """Each word of the array column ``name`` with the next one (null after the last)."""
    return F.arrays_zip(F.col(name).alias("word"), _after(name, 1).alias("next"))


def _buckets(pair: str) -> tuple[Column, Column]:
    """Buckets of a word and of the pair that it begins."""
    word, following = F.col(f"{pair}.word"), F.col(f"{pair}.next")
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)), F.pmod(F.xxhash64(word, following), F.lit(BUCKETS))


def _runs(name: str) -> Column:
    """Hashes of all runs of three words."""
    return F.transform(_after(name, 2), lambda x, k: F.xxhash64(F.get(name, k), F.get(name, k + 1), x))


def _repeated(name: str) -> Column:
    """Words that lie in a three-word run found twice or more; ``name`` holds the hashes of the runs.

    The high bits of each hash are sorted with its place in the low bits (enough for 33 million
    words), which brings equal runs together; the full hashes confirm them.
    """
    low = (1 << 25) - 1
    packed = F.sort_array(F.transform(name, lambda h, k: h.bitwiseAND(~low).bitwiseOR(k)))
    full = lambda s, i: F.get(name, F.get(s, i).bitwiseAND(low).cast("int"))
    same = lambda s, x, i: F.coalesce(F.get(name, x.bitwiseAND(low).cast("int")) == full(s, i), F.lit(False))
    held = F.transform(F.array(packed), lambda s: F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)))
    places = F.sort_array(F.transform(F.get(held, F.lit(0)), lambda x: x.bitwiseAND(low)))
    zero = F.lit(0).cast("long")
    covered = F.aggregate(
        places, F.struct(zero.alias("n"), zero.alias("end")),
        lambda s, k: F.struct((s.n + k + 3 - F.greatest(s.end, k)).alias("n"), (k + 3).alias("end")))
    return F.when(F.size(F.array_distinct(name)) == F.size(name), zero).otherwise(covered.n)


def log_ratios(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """ln P(bucket | trusted) - ln P(bucket | all), from documents (doc_id, text), in columns bucket and ratio.

    Buckets whose counts may differ by chance are left out, so that rare words don't speak against a document.
    """
    chosen = labels.where("trusted").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED)
    flagged = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("trusted", F.lit(1))), "doc_id", "left")
    pairs = flagged.select("trusted", words(F.col("text")).alias("w")).select("trusted", F.explode(_ngrams("w")).alias("p"))
    counts = stored(pairs.select("trusted", F.explode(F.array(*_buckets("p"))).alias("bucket")).groupBy("bucket").agg(
        F.count("*").alias("n"), F.count("trusted").alias("n_trusted")), "buckets")
    scale = counts.agg(F.coalesce(F.sum("n_trusted") / F.sum("n"), F.lit(0.0))).first()[0]
    due = F.col("n") * scale
    sure = F.abs(F.col("n_trusted") - due) >= DEVIATIONS * F.sqrt(due * (1 + scale) + 1)
    return counts.where(sure).select("bucket", (F.log(F.col("n_trusted") + 1) - F.log(due + 1)).alias("ratio"))


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """A row for each document: its counts, whether the rules fail it, its mean log ratio, and kept.

    ``labels`` has doc_id and trusted (boolean); labels of unknown documents have no effect, and
    without any trusted one every ratio is near 0. Null and empty texts have no words and fail the
    rules. Repeated rows each get a row; an empty table gives an empty result; other columns of
    ``docs`` are ignored.
    """
    ratios = stored(log_ratios(docs, labels), "ratios")
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), words(text).alias("w"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        duplicate_lines(text).cast("long").alias("n_dup_lines"),
    ).select("*", _runs("w").alias("runs"))
    measured = counted.select(
        "doc_id", "row", "w", F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
        _repeated("runs").alias("n_repeat_words"))
    kinds = [c for c in measured.columns if c != "w"]
    word, pair = _buckets("p")
    ngrams = measured.select(*kinds, F.explode_outer(_ngrams("w")).alias("p")).select(*kinds, word.alias("word"), pair.alias("pair"))
    # At most BUCKETS rows are sent to the workers.
    for name in ("word", "pair"):
        ngrams = ngrams.join(F.broadcast(ratios.select(F.col("bucket").alias(name), F.col("ratio").alias(f"{name}_ratio"))), name, "left")
    # Each task sums up its own documents, so one small row for each is shuffled.
    total = F.sum(F.coalesce("word_ratio", F.lit(0.0)) + F.coalesce("pair_ratio", F.lit(0.0)))
    scored = ngrams.groupBy(*kinds).agg(total.alias("total"))
    mean = F.when(F.col("n_words") > 0, F.col("total") / (2 * F.col("n_words"))).otherwise(0.0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    verdicts = scored.drop("row").withColumns({"mean_log_ratio": mean, "base_failed": failed}).drop("total").withColumn(
        "kept", ~F.col("base_failed") & (F.col("mean_log_ratio") >= threshold))
    # Stored, as a filter on the result would otherwise run the counting expressions inside each other.
    return stored(verdicts, "verdicts")
