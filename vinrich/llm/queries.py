"""Each operator over the stored tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrich.llm import (
    byte_bpe,
    decontamination,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    suffix_tree_lm,
)
from vinrich.sources.tables import read_table


def trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents; those of good quality that aren't toxic are trusted."""
    return read_table(spark, folder, "labels").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("trusted"))


def vocabulary() -> byte_bpe.Vocabulary:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shuffled shards of equal row counts."""
    assigned = sharding.assign_shards(read_table(spark, folder, "documents"), 16)
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"), percent=85)
    return found.drop("text_hash")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, secret_scan.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document by kind, with their places."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    shaped = [F.size(F.filter("spans", lambda s: s.kind == k)).cast("long").alias(f"n_{secret_scan.KINDS[k]}") for k in range(4)]
    fixed = F.filter("spans", lambda s: s.kind < secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id", *shaped[:3], F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), shaped[3])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rules and the likelihood verdict for every document."""
    return quality_rules.judge(read_table(spark, folder, "documents"), trusted(spark, folder))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its importance weight, and whether resampling keeps it."""
    return quality_classifier.resample(read_table(spark, folder, "documents"), trusted(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    hits = decontamination.benchmark_hits(F.col("text"), read_table(spark, folder, "benchmark"))
    return read_table(spark, folder, "documents").select("doc_id", hits.alias("h")).select(
        "doc_id", "h.n_words", "h.n_hit", F.size("h.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("h.items", ","), 256).alias("items_sha256"), (F.col("h.n_hit") > 0).alias("contaminated"), "h.spans")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under a suffix tree learned from nine tenths of them."""
    return suffix_tree_lm.score(read_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    known = vocabulary()
    encoded = byte_bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), known)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), known, encoded), 256).alias("decoded_sha256"))
