"""Lookup runs: what each one planned, how far it got, and finishing those that stopped.

A run plans batches (run_id, batch_id, payload); the request log holds what was sent of them so far. A
batch is answered once any of its requests succeeded. Answers stay within their run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrich.defaults import ATTRIBUTES
from vinrich.functions.keys import vin_pattern
from vinrich.operators.lookup import LOG_COLUMNS, run_lookup
from vinrich.operators.responses import answered_items, with_outcome


def unanswered_batches(batches: DataFrame, log: DataFrame) -> DataFrame:
    """Planned batches without a successful request."""
    return batches.join(with_outcome(log).where("ok").select("batch_id"), "batch_id", "left_anti")


def mapping_by_run(batches: DataFrame, log: DataFrame) -> DataFrame:
    """run_id, key and attributes of every key that a run had answered: the greatest attribute tuple."""
    items = answered_items(log, keep=("batch_id",))
    # Repeated answers go before the batches are joined.
    best = F.max(F.struct(*ATTRIBUTES)).alias("best")
    found = items.groupBy("batch_id", "vin_pattern").agg(best).join(batches.select("batch_id", "run_id"), "batch_id")
    return found.groupBy("run_id", "vin_pattern").agg(F.max("best").alias("best")).select("run_id", "vin_pattern", "best.*")


def finish_runs(batches: DataFrame, log: DataFrame, decoder, log_path: str, resume_id: str, max_attempts: int = 1) -> DataFrame:
    """Send every batch that no run had answered yet, once per attempt; the log with the new requests.

    New requests are appended to ``log_path`` as they are answered. If this stops too, the same call with
    the same ``resume_id`` sends only what is still open. ``log`` itself isn't changed.
    """
    sent = run_lookup(unanswered_batches(batches, log), decoder, log_path, max_attempts, run_id=resume_id)
    return log.select(*LOG_COLUMNS).unionByName(sent.select(*LOG_COLUMNS))


def run_report(batches: DataFrame, log: DataFrame) -> DataFrame:
    """For each run: batches planned, sent and answered, requests, keys asked and answered, and whether it finished.

    Keys come from tokens and echoed VINs of ten characters or more. A key that several batches of a run
    hold counts once.
    """
    requests = with_outcome(log).groupBy("batch_id").agg(
        F.count("*").alias("n"), F.max("ok").alias("ok"), F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))
    progress = batches.select("run_id", "batch_id").join(requests, "batch_id", "left").groupBy("run_id").agg(
        F.count("*").alias("n_batches"), F.count("n").alias("n_sent"), F.count_if("ok").alias("n_ok"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_requests"), F.min("first").alias("first_sent_at"), F.max("last").alias("last_sent_at"))
    planned = batches.select("run_id", F.explode(F.split("payload", ";")).alias("token")).where(F.length("token") >= 10).select(
        "run_id", vin_pattern("token").alias("key"), F.lit(True).alias("asked"))
    echoed = answered_items(log, keep=("batch_id",)).select("batch_id", F.col("vin_pattern").alias("key")).distinct().join(
        batches.select("batch_id", "run_id"), "batch_id").select("run_id", "key", F.lit(False).alias("asked"))
    keys = planned.union(echoed).groupBy("run_id", "key").agg(F.max("asked").alias("asked"), F.min("asked").alias("only_asked"))
    counts = keys.where("asked").groupBy("run_id").agg(F.count("*").alias("n_keys"), F.count_if(~F.col("only_asked")).alias("n_keys_answered"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return progress.join(counts, "run_id", "left").select(
        "run_id", "n_batches", "n_sent", "n_ok", "n_requests", none("n_keys"), none("n_keys_answered"), "first_sent_at", "last_sent_at",
        (F.col("n_ok") == F.col("n_batches")).alias("finished"))
