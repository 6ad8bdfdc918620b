"""The whole enrichment as a continuous job: landed lines in, a complete labeled export out.

Each micro-batch sets lines of rejected files aside, looks up keys never answered before, and
exports the lines whose key has an answer. The others wait. Every start first tries waiting lines again, so
keys of a failed request are resent although no new file has landed. All progress is in the
checkpoint and in the tables under one root folder:

* ``quarantine``: lines of files whose header was rejected,
* ``log``: every request with its response, one for fifty keys, so small next to the lines,
* ``mapping``: the engine specifications of all answered keys, by version,
* ``waiting``: lines whose key has no answer yet, by version,
* ``export``: labeled lines, one folder for each step. :func:`read_export` opens it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrich.defaults import ATTRIBUTES, LANDING_COLUMNS
from vinrich.functions.keys import is_valid_key
from vinrich.operators.cleaning import cleaned, drop_columns
from vinrich.operators.keys import batch_payloads, with_pattern
from vinrich.operators.landing import split_rejected_lines
from vinrich.operators.lookup import LOG_SCHEMA, run_lookup
from vinrich.operators.responses import answered_keys, mapping_from_log
from vinrich.sources import fs
from vinrich.sources.mapping_store import MappingStore
from vinrich.sources.versioned import VersionedTable
from vinrich.streaming.jobs import AVAILABLE_NOW
from vinrich.streaming.sinks import run_until_caught_up, write_epoch
from vinrich.workspace import new_folder


def _first_copies(lines: DataFrame) -> DataFrame:
    """Lines that differ in more than their landing, each from where it landed first."""
    landing = F.min(F.struct("landed_at", "source_file")).alias("landing")
    own = [c for c in lines.columns if c not in LANDING_COLUMNS]
    return lines.groupBy(*own).agg(landing).select(*own, "landing.source_file", "landing.landed_at")


def _recorded(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.parquet(log) if fs.exists(spark, log) else spark.createDataFrame([], LOG_SCHEMA)


def _export_answered(lines: DataFrame, waiting: VersionedTable, root: str, decoder) -> None:
    """Look up the unanswered keys of ``lines``, then export the lines with an answer and let the others wait.

    Waiting lines are stored last. A step that stops before is done again under the same number and
    overwrites its export; keys already answered are in the log and aren't sent again.
    """
    spark, log, step = waiting.spark, f"{root}/log", (waiting.versions() or [0])[-1] + 1
    staged = new_folder(spark, "lines-to-export")
    lines.write.parquet(staged)
    lines, mapping = spark.read.parquet(staged), MappingStore(spark, f"{root}/mapping")
    keys = lines.select("vin_pattern").distinct().join(answered_keys(_recorded(spark, log)), "vin_pattern", "left_anti")
    if not keys.isEmpty():
        run_lookup(batch_payloads(keys), decoder, log)
    recorded = _recorded(spark, log)
    if not keys.isEmpty() or mapping.current_path() is None:
        mapping.write(mapping_from_log(recorded))
    write_epoch(lines.join(mapping.current(), "vin_pattern"), f"{root}/export", step)
    waiting.write(lines.join(answered_keys(recorded), "vin_pattern", "left_anti"), step)


def enrich_continuously(stream: DataFrame, manifest: DataFrame, decoder, root: str, checkpoint: str, trigger: dict = AVAILABLE_NOW):
    """Keep the export under ``root`` complete while inspection lines land.

    ``manifest`` tells which files have a rejected header (``file_name``, ``header_ok``). Lines without a
    nine-character key can't be looked up and are left out.
    """
    spark, root = stream.sparkSession, root.rstrip("/")
    waiting = VersionedTable(spark, f"{root}/waiting")

    def enrich(batch: DataFrame, epoch: int) -> None:
        rejected, accepted = split_rejected_lines(manifest, batch)
        write_epoch(rejected, f"{root}/quarantine", epoch)
        lines = _first_copies(with_pattern(drop_columns(accepted)).where(is_valid_key("vin_pattern")))
        earlier = waiting.current()
        _export_answered(lines if earlier is None else lines.unionByName(earlier), waiting, root, decoder)

    earlier = waiting.current()
    if earlier is not None and not earlier.isEmpty():
        _export_answered(earlier, waiting, root, decoder)
    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(enrich).trigger(**trigger).start()
    return run_until_caught_up(q) if trigger == AVAILABLE_NOW else q


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Each exported inspection once, from where it landed first.

    Copies can land in different micro-batches, and a micro-batch can be replayed after a failure. Both
    only add copies to the stored export, which are merged here.
    """
    lines = _first_copies(spark.read.parquet(f"{root.rstrip('/')}/export").drop("epoch"))
    own = [c for c in cleaned(lines).columns if c not in ("vin_pattern", *ATTRIBUTES)]
    return lines.select("vin_pattern", *own, "source_file", *ATTRIBUTES)
