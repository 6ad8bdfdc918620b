"""Recorded decode requests: outcomes, result items, the mapping they imply, and health reports.

Input is a request log with columns request_id, batch_id, attempt, payload, sent_at,
http_status, body and elapsed_ms, as the lookup step writes it. Every function is a set of
column expressions, explodes and aggregations, so it runs on the executors at any log size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrich.defaults import ATTRIBUTES, RESPONSE_FIELDS
from vinrich.functions import responses as R
from vinrich.functions.keys import vin_pattern
from vinrich.functions.time import utc_date
from vinrich.operators.labeling import reduce_mapping

ITEM_FIELDS = ("VIN",) + tuple(RESPONSE_FIELDS.values())


def with_outcome(log: DataFrame) -> DataFrame:
    """Add ``error`` (timeout, http, parse or null) and ``ok`` to every request."""
    err = R.request_error(F.col("http_status"), F.col("body"))
    return log.withColumn("error", err).withColumn("ok", F.col("error").isNull())


def request_status(log: DataFrame) -> DataFrame:
    """Per request: status ok/failed, the error, and the number of Results elements if ok."""
    n = F.coalesce(F.size(R.results(R.parse_body(F.col("body")))), F.lit(0))
    out = with_outcome(log)
    return out.select(
        "request_id",
        "batch_id",
        "attempt",
        F.when(F.col("ok"), "ok").otherwise("failed").alias("status"),
        "error",
        F.when(F.col("ok"), F.greatest(n, F.lit(0))).cast("int").alias("n_items"),
    )


def _items(log: DataFrame, extra: list[str], parse=R.parse_body) -> DataFrame:
    v = parse(F.col("body"))
    exploded = log.select(*extra, F.posexplode(R.results(v)).alias("item_pos", "item"))
    return exploded.where(R.is_object(F.col("item")))


def result_items(log: DataFrame, fields: dict[str, str] = RESPONSE_FIELDS,
                 keep: tuple[str, ...] = ("request_id", "batch_id")) -> DataFrame:
    """One row per object element of a parseable Results array, fields as text or null.

    ``fields`` maps the mapping's attribute names to the service's field names; the echoed
    ``VIN`` is always read. ``keep`` names the columns of the request to keep.
    """
    items = _items(log, list(keep), R.parse_body_as_text)
    names = ("VIN",) + tuple(fields.values())
    return items.select(
        *keep,
        F.col("item_pos").cast("int").alias("item_pos"),
        *[R.field(F.col("item"), f).alias(f) for f in names],
    )


def valid_items(items: DataFrame) -> DataFrame:
    """Items whose echoed VIN can rebuild a key (at least 10 characters); bad ones drop alone."""
    return items.where(F.col("VIN").isNotNull() & (F.length("VIN") >= 10))


def with_result_pattern(items: DataFrame) -> DataFrame:
    """Add the key rebuilt from the echoed VIN (never from the item's position)."""
    return items.withColumn("vin_pattern", vin_pattern(F.col("VIN")))


def normalized_items(valid: DataFrame, fields: dict[str, str] = RESPONSE_FIELDS,
                     keep: tuple[str, ...] = ("request_id", "item_pos")) -> DataFrame:
    """Valid items in the mapping's form: the columns to ``keep``, key and four attributes, '' where unknown."""
    return valid.select(
        *keep,
        vin_pattern(F.col("VIN")).alias("vin_pattern"),
        *[F.coalesce(F.col(src), F.lit("")).alias(dst) for dst, src in fields.items()],
    )


def answered_items(log: DataFrame, fields: dict[str, str] = RESPONSE_FIELDS,
                   keep: tuple[str, ...] = ("request_id", "item_pos")) -> DataFrame:
    """Normalized valid items of successful requests (status 200, complete JSON object)."""
    ok = with_outcome(log).where(F.col("ok"))
    return normalized_items(valid_items(result_items(ok, fields)), fields, keep)


def mapping_from_log(log: DataFrame, fields: dict[str, str] = RESPONSE_FIELDS) -> DataFrame:
    """The five-column mapping implied by successful responses, one row per key.

    ``fields`` names the service's field for each attribute, so a renamed response field is a
    parameter change rather than an all-blank column.
    """
    return reduce_mapping(answered_items(log, fields).select("vin_pattern", *ATTRIBUTES))


def conflicting_answers(log: DataFrame) -> DataFrame:
    """Keys answered with more than one distinct attribute tuple across responses."""
    items = answered_items(log)
    return (
        items.groupBy("vin_pattern")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.countDistinct(F.struct(*[F.col(a) for a in ATTRIBUTES])).alias("n_tuples"),
        )
        .where(F.col("n_tuples") > 1)
    )


def answered_keys(log: DataFrame) -> DataFrame:
    """Distinct keys that successful requests held, whether or not the service knew them."""
    sent = with_outcome(log).where(F.col("ok")).select(F.explode(F.split("payload", ";")).alias("token"))
    return sent.select(vin_pattern(F.substring_index("token", ",", 1)).alias("vin_pattern")).distinct()


def failure_report(log: DataFrame) -> DataFrame:
    """Per UTC day of sending: requests by outcome, retries and mean latency."""
    out = with_outcome(log).withColumn("day", utc_date(F.col("sent_at")))

    def n(cond):
        return F.count(F.when(cond, 1)).alias

    return out.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        n(F.col("ok"))("n_ok"),
        n(F.col("error") == "timeout")("n_timeout"),
        n(F.col("error") == "http")("n_http"),
        n(F.col("error") == "parse")("n_parse"),
        n(F.col("attempt") > 1)("n_retries"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )


def _latest(cols: list[str]):
    """max_by over (attempt, request_id): the latest attempt of a batch."""
    return F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col("attempt"), F.col("request_id")))


def batch_outcomes(log: DataFrame) -> DataFrame:
    """Per batch: attempts, first and last send, whether any and the latest attempt succeeded."""
    out = with_outcome(log)
    agg = out.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.max(F.col("ok")).alias("ever_ok"),
        _latest(["ok", "payload"]).alias("last"),
    )
    return agg.select(
        "batch_id",
        "attempts",
        "first_sent_at",
        "last_sent_at",
        "ever_ok",
        F.col("last.ok").alias("final_ok"),
        F.size(F.split(F.col("last.payload"), ";")).cast("int").alias("n_tokens"),
    )


def pending_batches(log: DataFrame) -> DataFrame:
    """Batches whose latest attempt failed: what a restarted run must resend."""
    out = with_outcome(log)
    agg = out.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        _latest(["ok", "payload", "request_id", "error"]).alias("last"),
    )
    return agg.where(~F.col("last.ok")).select(
        "batch_id",
        F.col("last.payload").alias("payload"),
        "attempts",
        F.col("last.request_id").alias("last_request_id"),
        F.col("last.error").alias("last_error"),
    )


def field_coverage(log: DataFrame) -> DataFrame:
    """Per response field: items where it is missing, null, empty, a number or text.

    Counts every object element of Results in bodies that are complete JSON objects, whatever
    the HTTP status. One pass computes all counts; the result is turned into one row per field.
    """
    items = _items(log, [])
    kinds = items.select(*[R.field_kind(F.col("item"), f).alias(f) for f in ITEM_FIELDS])
    classes = ("missing", "null", "empty", "number", "text")
    sums = [F.count(F.lit(1)).alias("n_items")] + [
        F.count(F.when(F.col(f) == c, 1)).alias(f"{f}__{c}") for f in ITEM_FIELDS for c in classes
    ]
    totals = kinds.agg(*sums)
    per_field = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("field"), *[F.col(f"{f}__{c}").alias(f"n_{c}") for c in classes])
                for f in ITEM_FIELDS
            ]
        )
    ).alias("r")
    return totals.select("n_items", per_field).select(
        F.col("r.field").alias("field"), "n_items", *[F.col(f"r.n_{c}").alias(f"n_{c}") for c in classes]
    )
