"""From raw documents to token ids: a pipeline of five stages over one table.

Every stage takes the documents that the one before it kept. Between stages the documents are written
to the session's shared folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrich.llm import byte_bpe, decontamination, near_duplicates, quality_classifier, secret_scan
from vinrich.llm.queries import trusted, vocabulary
from vinrich.llm.storage import stored
from vinrich.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep what the importance sample towards trusted documents holds."""
    return quality_classifier.keep_sampled(docs, trusted(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return docs.where(~decontamination.leaked(F.col("text"), read_table(spark, folder, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets inside the texts; all documents stay."""
    return secret_scan.without_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids and their number; the text is what the ids decode to."""
    known = vocabulary()
    encoded = byte_bpe.encode(docs, known)
    text = F.decode(byte_bpe.decode(F.col("ids"), known, encoded), "UTF-8")
    return encoded.withColumns({"text": text, "n_tokens": F.size("ids").cast("long")})


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
