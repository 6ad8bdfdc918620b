"""The enrichment flows: convert, look up, label, export, upsert and retry.

Each flow writes what it must keep (cleaned table, request log, mapping, export) and returns
DataFrames read back from those writes, so later actions reuse stored results instead of
recomputing them, and the lineage of every later step starts at a durable table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrich.defaults import (
    ATTRIBUTES,
    BATCH_SIZE,
    EXPORT_FILES,
    MAPPING_COLUMNS,
    MAX_CLEANED_FILES,
    MODEL_YEAR,
    SAMPLE_FRACTION,
    SAMPLE_SEED,
)
from vinrich.operators import keys as key_ops
from vinrich.operators.cleaning import cleaned, drop_columns
from vinrich.operators.labeling import label, matched, quoted, reduce_mapping
from vinrich.operators.lookup import LOG_COLUMNS, run_lookup
from vinrich.operators.lookup_runs import finish_runs, mapping_by_run
from vinrich.operators.responses import mapping_from_log, pending_batches, request_status
from vinrich.operators.sampling import keyed_sample
from vinrich.sources import fs
from vinrich.sources.landed_csv import landed_layouts, missing_columns, read_by_name, read_landed_csv
from vinrich.sources.mapping_store import MappingStore
from vinrich.sources.sinks import write_compacted, write_files
from vinrich.sources.storage import footprint
from vinrich.sources.versioned import VersionedTable
from vinrich.workspace import new_folder


@dataclass
class LookupRun:
    """Outcome of a lookup run: its request log, per-request status and the stored mapping."""

    log: DataFrame
    status: DataFrame
    mapping: DataFrame | None


@dataclass
class Conversion:
    """The stored cleaned table and its storage footprint."""

    table: DataFrame
    footprint: DataFrame


def convert_csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str,
                           max_files: int | None = MAX_CLEANED_FILES) -> Conversion:
    """Read landed CSV as strings, drop the listed columns, store compact Parquet, report size."""
    raw = read_landed_csv(spark, csv_path)
    out = drop_columns(raw)
    out = out.drop(*[c for c in ("source_file", "landed_at") if c in out.columns])
    write_compacted(out, parquet_path, max_files)
    return Conversion(spark.read.parquet(parquet_path), footprint(spark, parquet_path))


@dataclass
class MixedConversion:
    """The stored cleaned table, and the columns that each file lacked."""

    table: DataFrame
    missing: DataFrame


def convert_mixed_headers(spark: SparkSession, csv_path: str, parquet_path: str, columns: Sequence[str] | None = None,
                          max_files: int | None = MAX_CLEANED_FILES) -> MixedConversion:
    """Convert landed CSV files of several senders into one cleaned table with ``source_file``.

    Senders may order and spell columns as they like or leave some out. ``columns`` names those to keep
    (by default all that any file has, without the administrative ones). The table replaces an older copy
    at ``parquet_path``; the missing columns of each file are stored beside it, with the ending ``-missing``.
    """
    layouts = landed_layouts(spark, csv_path)
    lines = drop_columns(read_by_name(spark, csv_path, layouts, columns, keep_source=True))
    kept = [c for c in lines.columns if c != "source_file"]
    write_compacted(lines.select("source_file", *map(quoted, kept)), parquet_path, max_files)
    report = f"{parquet_path.rstrip('/')}-missing"
    missing_columns(spark, layouts, kept).write.mode("overwrite").parquet(report)
    return MixedConversion(spark.read.parquet(parquet_path), spark.read.parquet(report))


def lookup_keys(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct valid keys of ``facts``, capped to the first ``limit`` in md5 order if given."""
    keys = key_ops.valid_patterns(facts)
    return key_ops.cap_patterns(keys, limit).select("vin_pattern") if limit else keys


def build_mapping(facts: DataFrame, decoder, mapping_path: str, limit: int | None = None,
                  size: int = BATCH_SIZE, buckets: int = 1, max_attempts: int = 1,
                  model_year: str = MODEL_YEAR, keys: DataFrame | None = None,
                  log_path: str | None = None, retry_delay_s: float = 0.0) -> LookupRun:
    """Look up every distinct valid key of ``facts`` (or ``keys``) and store the mapping.

    Keys are batched ``size`` at a time and sent once per attempt; the request log is written to
    ``log_path`` (a fresh scratch folder by default) and every later result derives from it. One
    ordered bucket gives ceil(keys / ``size``) requests whatever the session's settings; more
    ``buckets`` add one short batch each at most. The mapping keeps one row per key
    (the greatest attribute tuple) and becomes the newest version in ``mapping_path``, which
    :func:`current_mapping` opens. An older mapping stays in force until then, and when no batch returned
    an item, nothing is written.
    """
    spark = facts.sparkSession
    wanted = keys if keys is not None else lookup_keys(facts, limit)
    batches = key_ops.batch_payloads(wanted, size, buckets, model_year)
    log = run_lookup(batches, decoder, log_path or new_folder(spark, "lookup-log"), max_attempts, retry_delay_s)
    mapping = mapping_from_log(log)
    if mapping.isEmpty():
        return LookupRun(log, request_status(log), None)
    return LookupRun(log, request_status(log), MappingStore(spark, mapping_path).write(mapping))


def empty_mapping(spark: SparkSession) -> DataFrame:
    """A mapping with no rows, for labeling before any lookup has answered."""
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in MAPPING_COLUMNS))


def current_mapping(spark: SparkSession, mapping_path: str) -> DataFrame:
    """The newest mapping stored at ``mapping_path``, or an empty one when none was stored.

    A plain Parquet folder counts as the version before all others.
    """
    stored = MappingStore(spark, mapping_path).current()
    if stored is not None:
        return stored
    if fs.is_complete_dataset(spark, mapping_path):
        return spark.read.parquet(mapping_path)
    return empty_mapping(spark)


def sample_map_label(cleaned_rows: DataFrame, decoder, mapping_path: str,
                     fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED,
                     sample_key: str = "record_number") -> DataFrame:
    """Discover keys in a keyed sample, store their mapping, then label every row.

    Sampling limits only key discovery: all rows are labeled, and rows whose key was not
    sampled or got no answer carry null attributes.
    """
    spark = cleaned_rows.sparkSession
    sample = keyed_sample(cleaned_rows, sample_key, fraction, seed)
    run = build_mapping(sample, decoder, mapping_path)
    # Without an answer an older mapping stays stored, but doesn't label these rows.
    return label(cleaned_rows, empty_mapping(spark) if run.mapping is None else run.mapping)


def export_labeled(cleaned_rows: DataFrame, mapping: DataFrame, out_path: str,
                   num_files: int | None = EXPORT_FILES) -> DataFrame:
    """Label with the stored mapping and write only the matched rows (one file by default)."""
    write_files(matched(label(cleaned_rows, mapping)), out_path, num_files)
    return cleaned_rows.sparkSession.read.parquet(out_path)


def enrich_end_to_end(spark: SparkSession, csv_path: str, workdir: str, decoder,
                      max_files: int | None = MAX_CLEANED_FILES, num_files: int | None = EXPORT_FILES) -> DataFrame:
    """Convert landed CSV, look up every valid key, label all rows and export the matched ones.

    Layout under ``workdir``: ``cleaned`` (Parquet), ``lookup_log`` (every request with its
    response), ``lookup_status`` (status and error of every request), ``mapping`` and ``export``.
    The mapping is written once and read back for labeling; the export is labeled from the
    stored tables.
    """
    base = workdir.rstrip("/")
    conv = convert_csv_to_parquet(spark, csv_path, f"{base}/cleaned", max_files)
    run = build_mapping(conv.table, decoder, f"{base}/mapping", log_path=f"{base}/lookup_log")
    run.status.write.mode("overwrite").parquet(f"{base}/lookup_status")
    mapping = empty_mapping(spark) if run.mapping is None else run.mapping
    return export_labeled(conv.table, mapping, f"{base}/export", num_files)


def incremental_mapping_upsert(facts: DataFrame, store: MappingStore, decoder,
                               initial: DataFrame | None = None) -> DataFrame:
    """Look up only keys absent from the stored mapping and store the merged mapping.

    The stored mapping is the store's current version, or ``initial`` when the store is empty;
    it is reduced to one row per key and its values are kept as they are. New answers are added
    as a new version; when no new key got an answer nothing is written and the stored mapping is
    returned unchanged.
    """
    spark = facts.sparkSession
    stored = store.current()
    if stored is None:
        stored = initial if initial is not None else empty_mapping(spark)
    stored = reduce_mapping(stored)
    missing = key_ops.valid_patterns(facts).join(stored.select("vin_pattern"), "vin_pattern", "left_anti")
    staging = new_folder(spark, "upsert-answers")
    run = build_mapping(facts, decoder, staging, keys=missing)
    if run.mapping is None:
        return stored
    merged = stored.unionByName(run.mapping.join(stored.select("vin_pattern"), "vin_pattern", "left_anti"))
    return store.write(merged)


def retry_failed_batches(log: DataFrame, decoder, log_path: str, max_attempts: int = 3) -> DataFrame:
    """Resend the batches whose latest attempt failed, in rounds, up to ``max_attempts`` each.

    New attempts are appended to ``log_path`` with attempt numbers after the batch's last one;
    earlier attempts are never rewritten. Returns the combined log (old rows and new attempts).
    """
    spark = log.sparkSession
    run_id = uuid.uuid4().hex
    combined = log
    for _ in range(max_attempts):
        pending = pending_batches(combined)
        attempts = combined.groupBy("batch_id").agg(F.max("attempt").alias("last_attempt"))
        todo = pending.join(attempts, "batch_id").where(F.col("last_attempt") < max_attempts)
        if todo.isEmpty():
            break
        sent = decoder.respond(
            todo.select("batch_id", "payload", (F.col("last_attempt") + 1).cast("int").alias("attempt")), run_id
        )
        # Read back from a folder of its own: ``log`` may itself lie in ``log_path``.
        answers = new_folder(spark, "resent")
        sent.select(*LOG_COLUMNS).write.parquet(answers)
        sent = spark.read.parquet(answers)
        sent.write.mode("append").parquet(log_path)
        combined = combined.unionByName(sent)
    return combined


def resume_lookup_runs(batches: DataFrame, log: DataFrame, decoder, log_path: str, mappings: VersionedTable, resume_id: str,
                       max_attempts: int = 1) -> DataFrame:
    """Finish all stopped lookup runs and store the complete mapping of every run.

    ``batches`` is what the runs planned and ``log`` what was sent of it. Only batches without an answer are
    sent; new requests go to ``log_path``. A call that stopped goes on when repeated with the same ``resume_id``.
    """
    return mappings.write(mapping_by_run(batches, finish_runs(batches, log, decoder, log_path, resume_id, max_attempts)))


def _looked_up(keys: DataFrame, decoder, log_path: str, run_id: str, size: int, max_attempts: int) -> DataFrame:
    return mapping_from_log(run_lookup(key_ops.batch_payloads(keys, size), decoder, log_path, max_attempts, run_id=run_id))


def refresh_labeled_export(store: MappingStore, export: VersionedTable, decoder, log_path: str, run_id: str,
                           size: int = BATCH_SIZE, max_attempts: int = 1) -> DataFrame:
    """Ask the decode service again for every stored key, and correct the mapping and the labeled export.

    An answer replaces all four attributes, even with blanks; a key without one keeps its own. The corrected
    export has ``changed``, true where an attribute differs from the export before. Both tables get a new version,
    so the old ones stay in force until these are complete. A call that stopped is repeated with the same
    ``run_id`` and sends no answered request again.
    """
    old = reduce_mapping(store.current())
    fresh = _looked_up(old.select("vin_pattern"), decoder, log_path, run_id, size, max_attempts)
    both = old.alias("old").join(fresh.select("vin_pattern", F.struct(*ATTRIBUTES).alias("fresh")), "vin_pattern", "left")
    new = store.write(both.select("vin_pattern", F.coalesce("fresh", F.struct(*(F.col(f"old.{a}") for a in ATTRIBUTES))).alias("new")).select("vin_pattern", "new.*"))
    lines = export.current().drop("changed")
    was, now = F.struct(*ATTRIBUTES), F.coalesce("new", F.struct(*ATTRIBUTES))
    corrected = lines.join(new.select("vin_pattern", was.alias("new")), "vin_pattern", "left").withColumns({"now": now, "changed": now != was})
    kept = [quoted(c) for c in lines.columns if c not in ATTRIBUTES]
    return export.write(corrected.select(*kept, "now.*", "changed"))


def add_run(rows: DataFrame, table: str, run_id: str) -> DataFrame:
    """Add ``rows`` to a table that grows by runs, unless this run has added its rows already."""
    path = f"{table.rstrip('/')}/run={run_id}"
    if not fs.is_complete_dataset(rows.sparkSession, path):
        rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def read_runs(spark: SparkSession, table: str, without: str | None = None) -> DataFrame | None:
    """All rows of a table that grows by runs, or those of all runs but one; None if there are none."""
    runs = [f"{table.rstrip('/')}/{name}" for name in fs.list_children(spark, table) if name != f"run={without}"]
    complete = [r for r in runs if fs.is_complete_dataset(spark, r)]
    return spark.read.parquet(*complete) if complete else None


def incremental_enrich(landed: DataFrame, base: str, store: MappingStore, decoder, run_id: str,
                       size: int = BATCH_SIZE, max_attempts: int = 1) -> DataFrame:
    """Bring cleaned table, mapping and labeled export up to date with newly ``landed`` lines.

    Only keys that the mapping lacks are looked up, those of older lines too. The export gains the new lines
    with a known key and the older ones whose key is answered only now; what it holds already is neither joined
    nor written again. Returns the whole export with ``origin``: new, backfilled or kept.

    Cleaned lines, export and answers lie under ``base`` (``cleaned``, ``export``, ``lookup_log``), with a folder
    for each run. The mapping is stored last. So a run that stopped is repeated with the same ``run_id``: it sends
    no answered request again and adds no line twice.
    """
    spark = landed.sparkSession
    base = base.rstrip("/")
    new = add_run(cleaned(landed), f"{base}/cleaned", run_id)
    older = read_runs(spark, f"{base}/cleaned", without=run_id)
    older = new.limit(0) if older is None else older
    stored = store.current()
    stored = empty_mapping(spark) if stored is None else reduce_mapping(stored)
    keys = key_ops.valid_patterns(new.select("vin").union(older.select("vin")))
    missing = keys.join(stored.select("vin_pattern"), "vin_pattern", "left_anti")
    fresh = _looked_up(missing, decoder, f"{base}/lookup_log", run_id, size, max_attempts)
    labeled = label(new, stored.unionByName(fresh)).withColumn("origin", F.lit("new"))
    backfilled = label(older, fresh).withColumn("origin", F.lit("backfilled"))
    added = add_run(matched(labeled.unionByName(backfilled)), f"{base}/export", run_id)
    if not fresh.isEmpty():
        store.write(stored.unionByName(fresh))
    kept = read_runs(spark, f"{base}/export", without=run_id)
    return added if kept is None else kept.withColumn("origin", F.lit("kept")).unionByName(added)


def store_deduplicated_mapping(mapping: DataFrame, path: str) -> DataFrame:
    """Reduce the mapping to one row per key and store it, replacing ``path``."""
    write_files(reduce_mapping(mapping), path, None)
    return mapping.sparkSession.read.parquet(path)


def dedupe_stored_mapping(store: MappingStore) -> DataFrame | None:
    """Replace the store's current mapping by its one-row-per-key reduction, as a new version.

    The previous version stays readable until the new one has committed; None when the store
    holds no mapping yet.
    """
    current = store.current()
    return None if current is None else store.write(reduce_mapping(current))


def store_mapping_from_log(log: DataFrame, path: str) -> DataFrame | None:
    """Store the mapping implied by recorded responses; write nothing when no item survives."""
    mapping = mapping_from_log(log)
    if mapping.isEmpty():
        return None
    write_files(mapping, path, None)
    return log.sparkSession.read.parquet(path)
