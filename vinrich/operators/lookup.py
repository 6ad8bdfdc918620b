"""Looking keys up in the decode service, on the executors, with a durable request log.

A decoder has a method ``respond(batches, run_id)`` that turns request batches (batch_id, attempt, payload)
into request-log rows: request_id, batch_id, attempt, payload, sent_at, http_status, body and elapsed_ms. It may
have an attribute ``save_every``, the requests after which responses are saved. Two decoders exist:

* :class:`HttpDecoder` posts each payload to the remote service from a Python worker
  (``mapInPandas``). ``concurrency`` bounds how many requests are in flight cluster-wide.
* :class:`CatalogDecoder` answers from an offline snapshot of the service's catalog with a join,
  in the same response format, so every later step is identical whichever decoder is used.

:func:`run_lookup` saves responses to an append-only log folder as they come and derives
everything else from that folder, so neither later actions nor a restart repeat remote calls; failed
batches are resent in rounds until they succeed or the attempts run out.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrich.defaults import CATALOG_FIELDS, DECODE_URL, REQUEST_TIMEOUT_S, RESPONSE_FIELDS
from vinrich.functions.keys import vin_pattern
from vinrich.operators.responses import with_outcome
from vinrich.sources import fs
from vinrich.workspace import new_folder

LOG_SCHEMA = (
    "request_id bigint, batch_id bigint, attempt int, payload string, sent_at timestamp, "
    "http_status int, body string, elapsed_ms int"
)
LOG_COLUMNS = [field.split()[0] for field in LOG_SCHEMA.split(", ")]

# A transport sends one payload and returns (http_status, body); it raises on a timeout.
Transport = Callable[[str], "tuple[int, str]"]


def _request_id(run_id: str):
    return F.xxhash64(F.lit(run_id), F.col("batch_id"), F.col("attempt"))


class HttpDecoder:
    """Posts payloads as form data (``format=json``, ``data=<payload>``) from the executors.

    ``transport`` replaces the HTTP call (it must be picklable); by default the standard library
    posts to ``url`` with ``timeout`` seconds, so executors need no extra package. A timeout is recorded with a null status, any other
    exception as status 599 with the error text as body, so one bad batch never stops the rest. A lookup
    saves its responses after every ``save_every`` requests.
    """

    def __init__(self, url: str = DECODE_URL, timeout: float = REQUEST_TIMEOUT_S, concurrency: int = 1,
                 transport: Transport | None = None, save_every: int = 500):
        self.url, self.timeout, self.concurrency, self.transport = url, timeout, concurrency, transport
        self.save_every = save_every

    def respond(self, batches: DataFrame, run_id: str) -> DataFrame:
        url, timeout, transport = self.url, self.timeout, self.transport

        def fetch_partition(frames):
            import datetime as dt
            import time

            import pandas as pd

            send = transport
            if send is None:
                import urllib.error
                import urllib.parse
                import urllib.request

                def send(payload):
                    form = urllib.parse.urlencode({"format": "json", "data": payload}).encode()
                    try:
                        with urllib.request.urlopen(url, data=form, timeout=timeout) as r:
                            return r.status, r.read().decode("utf-8", "replace")
                    except urllib.error.HTTPError as err:
                        return err.code, err.read().decode("utf-8", "replace")

            for pdf in frames:
                rows = []
                for batch_id, attempt, payload in zip(pdf["batch_id"], pdf["attempt"], pdf["payload"]):
                    sent = dt.datetime.now(dt.timezone.utc)
                    start = time.monotonic()
                    try:
                        status, body = send(payload)
                    except TimeoutError:
                        status, body = None, None
                    except Exception as exc:
                        if "timeout" in type(exc).__name__.lower() or "timed out" in str(exc).lower():
                            status, body = None, None
                        else:
                            status, body = 599, f"{type(exc).__name__}: {exc}"
                    elapsed = int((time.monotonic() - start) * 1000)
                    rows.append((batch_id, attempt, payload, sent, status, body, elapsed))
                out = pd.DataFrame(rows, columns=["batch_id", "attempt", "payload", "sent_at", "http_status", "body", "elapsed_ms"])
                out["http_status"] = out["http_status"].astype("Int32")
                out["elapsed_ms"] = out["elapsed_ms"].astype("int32")
                yield out

        schema = "batch_id bigint, attempt int, payload string, sent_at timestamp, http_status int, body string, elapsed_ms int"
        sent = batches.select("batch_id", "attempt", "payload").repartition(self.concurrency).mapInPandas(fetch_partition, schema)
        return sent.select(_request_id(run_id).alias("request_id"), *sent.columns)


class CatalogDecoder:
    """Answers payloads from a catalog snapshot, with the remote service's response format.

    Each token's key is looked up in the catalog ; every catalog
    row of the key becomes one result item echoing the token's VIN part, and unknown keys are
    left out. Items are grouped back per batch (at most one batch of tokens per group) and
    serialised as the service's JSON body.
    """

    #: A catalog answers all requests in one job.
    save_every = None

    def __init__(self, catalog: DataFrame, fields: dict[str, str] = CATALOG_FIELDS):
        self.catalog, self.fields = catalog, fields

    def respond(self, batches: DataFrame, run_id: str) -> DataFrame:
        toks = batches.select(
            "batch_id", "attempt", "payload", F.posexplode(F.split("payload", ";")).alias("pos", "token")
        ).withColumn("echo", F.substring_index("token", ",", 1))
        toks = toks.withColumn("key", vin_pattern(F.col("echo")))
        attrs = {RESPONSE_FIELDS[name]: F.col(src) for name, src in self.fields.items()}
        cat = self.catalog.select(F.col("vin_pattern").alias("key"), *[c.alias(f) for f, c in attrs.items()])
        hits = toks.join(cat, "key")
        item = F.struct(F.col("echo").alias("VIN"), *[F.col(f) for f in attrs])
        per_batch = hits.groupBy("batch_id", "attempt").agg(
            F.sort_array(F.collect_list(F.struct(F.col("pos"), F.to_json(item, {"ignoreNullFields": "false"}).alias("j")))).alias("items")
        )
        answered = batches.select("batch_id", "attempt", "payload").join(per_batch, ["batch_id", "attempt"], "left")
        items_json = F.coalesce(F.array_join(F.transform("items", lambda x: x["j"]), ","), F.lit(""))
        count = F.coalesce(F.size("items"), F.lit(0)).cast("string")
        body = F.concat(
            F.lit('{"Count": '), count, F.lit(', "Message": "Results returned successfully", "SearchCriteria": null, "Results": ['),
            items_json, F.lit("]}"),
        )
        return answered.select(
            _request_id(run_id).alias("request_id"),
            "batch_id",
            F.col("attempt").cast("int").alias("attempt"),
            "payload",
            F.current_timestamp().alias("sent_at"),
            F.lit(200).cast("int").alias("http_status"),
            body.alias("body"),
            F.lit(0).cast("int").alias("elapsed_ms"),
        )


def run_log(spark: SparkSession, log_path: str, run_id: str) -> DataFrame:
    """The requests of one run among all that ``log_path`` holds; empty before the first."""
    log = spark.read.parquet(log_path) if fs.exists(spark, log_path) else spark.createDataFrame([], LOG_SCHEMA)
    return log.where(F.col("request_id") == _request_id(run_id))


def run_lookup(batches: DataFrame, decoder, log_path: str, max_attempts: int = 1, retry_delay_s: float = 0.0,
               run_id: str | None = None) -> DataFrame:
    """Send ``batches`` (batch_id, payload), resending failed ones up to ``max_attempts`` times.

    Responses are appended to ``log_path`` after every ``decoder.save_every`` requests and read back
    from there, so whatever actions follow, no remote call is repeated. A run that stopped goes on
    where it was if it is started again with the same ``run_id`` and batches: only requests without a saved
    response are sent. ``retry_delay_s`` pauses between rounds to let an overloaded service
    recover. Returns the request log of this run, without those of other runs in the folder.
    """
    spark = batches.sparkSession
    run_id = run_id or uuid.uuid4().hex
    staged = new_folder(spark, "requests")
    batches.select("batch_id", "payload").write.parquet(staged)
    requests = spark.read.parquet(staged)
    save_every = getattr(decoder, "save_every", None)
    parts = max(1, math.ceil(requests.count() / save_every)) if save_every else 1
    for attempt in range(1, max_attempts + 1):
        tried = with_outcome(run_log(spark, log_path, run_id)).groupBy("batch_id").agg(
            F.max("attempt").alias("last"), F.max("ok").alias("answered"))
        due = ~F.coalesce("answered", F.lit(False)) & (F.coalesce("last", F.lit(0)) < attempt)
        pending = requests.join(tried, "batch_id", "left").where(due).select("batch_id", "payload")
        if attempt > 1:
            if pending.isEmpty():
                continue
            time.sleep(retry_delay_s)
        for part in range(parts):
            group = pending.where(F.pmod("batch_id", F.lit(parts)) == part)
            sent = decoder.respond(group.withColumn("attempt", F.lit(attempt).cast("int")), run_id)
            sent.select(*LOG_COLUMNS).write.mode("append").parquet(log_path)
    return run_log(spark, log_path, run_id)
