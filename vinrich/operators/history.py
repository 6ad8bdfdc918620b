"""The history of the engine mapping: every version of a key's specifications that the service ever gave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinrich.defaults import ATTRIBUTES
from vinrich.operators.responses import normalized_items, result_items, valid_items, with_outcome

#: Time that one task looks at in the history of a key.
_STRETCH = 30 * 86_400  # seconds


def _merge_equal_neighbours(answers: DataFrame, keys: list[str]) -> DataFrame:
    """Merge neighbouring ``answers`` (asked, answer, n_answers) of the same ``keys`` that are equal, and number them."""
    in_order = Window.partitionBy(*keys).orderBy("asked")
    marked = answers.withColumn("begins", (~F.col("answer").eqNullSafe(F.lag("answer").over(in_order))).cast("bigint"))
    numbered = marked.withColumn("version", F.sum("begins").over(in_order))
    return numbered.groupBy(*keys, "version").agg(
        F.min("asked").alias("asked"), F.any_value("answer").alias("answer"), F.sum("n_answers").alias("n_answers"))


def mapping_history(log: DataFrame) -> DataFrame:
    """One row for each version of a key's specifications, with the time from which and up to which it held.

    Successful requests in ``log`` are read in the order they were sent. Answers that repeat the one before
    belong to its version; one that comes back later starts a new version. Of several answers in one request
    the greatest counts. Answers are merged within stretches of time first, so a key that most requests
    ask for is spread over many tasks, and only its versions meet in one.
    """
    sent = ("sent_at", "request_id")
    items = normalized_items(valid_items(result_items(with_outcome(log).where("ok"), keep=sent)), keep=sent)
    answers = items.groupBy("vin_pattern", *sent).agg(F.max(F.struct(*ATTRIBUTES)).alias("answer")).select(
        "vin_pattern", F.floor(F.unix_seconds("sent_at") / _STRETCH).alias("stretch"), F.struct(*sent).alias("asked"), "answer",
        F.lit(1).cast("bigint").alias("n_answers"))
    within = _merge_equal_neighbours(answers, ["vin_pattern", "stretch"]).drop("version")
    versions = _merge_equal_neighbours(within, ["vin_pattern"])
    begins = F.col("asked.sent_at")
    return versions.select(
        "vin_pattern", "version", *[F.col("answer")[a].alias(a) for a in ATTRIBUTES], begins.alias("valid_from"),
        F.lead(begins).over(Window.partitionBy("vin_pattern").orderBy("version")).alias("valid_to"), "n_answers")
