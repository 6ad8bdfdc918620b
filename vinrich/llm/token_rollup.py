"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes holds a row with sign -1 for what a document counted before and one with sign 1 for
what it counts now: an insert has only the second, a delete only the first, a revision both. Their
sums are stored, a few rows for each batch, and the totals are the sums over all batches; documents
counted earlier aren't read again. A batch counts once however often it is sent.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrich.llm.byte_bpe import Vocabulary
from vinrich.sources.fs import is_complete_dataset, list_children

KEYS = ("source", "lang", "tokenizer")
#: How the vocabulary splits texts before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def token_count(text: Column, vocabulary: Vocabulary, spark: SparkSession) -> Column:
    """Tokens of each text without special ones; none for a null text."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        encoding = tiktoken.Encoding("count", pat_str=SPLIT, mergeable_ranks=shared.value.ranks, special_tokens={})
        return pa.array((len(encoding.encode_ordinary(t.as_py() or "")) for t in texts), pa.int64())

    return run(text)


def signed(before: DataFrame | None = None, after: DataFrame | None = None) -> DataFrame:
    """Changes that turn the counts ``before`` into those ``after``; both have the keys and n_tokens."""
    parts = [df.select(*KEYS, "n_tokens", F.lit(s).alias("sign")) for df, s in ((before, -1), (after, 1)) if df is not None]
    if not parts:
        raise ValueError("a batch needs counts before or after it")
    return parts[0] if len(parts) == 1 else parts[0].unionAll(parts[1])


def _attempts(spark: SparkSession, store: str, batch: str) -> list[str]:
    folder = f"{store}/{batch}"
    return [p for p in (f"{folder}/{x}" for x in sorted(list_children(spark, folder))) if is_complete_dataset(spark, p)]


def commit(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch to the store; False if a batch of that name is there already.

    Every attempt writes to a folder of its own, and totals read one finished attempt of each batch, so
    neither a failed attempt nor two at once can count twice.
    """
    spark = changes.sparkSession
    if _attempts(spark, store, batch):
        return False
    sums = changes.groupBy(*KEYS).agg(
        F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).alias("n_tokens"))
    sums.write.parquet(f"{store}/{batch}/{uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens for each source, language and tokenizer; a null is a key like any other.

    Keys whose documents are all gone are left out. A store without batches gives no rows.
    """
    paths = [a[0] for b in list_children(spark, store) if (a := _attempts(spark, store, b))]
    schema = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
    batches = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    summed = batches.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return summed.where("n_docs != 0")
