"""Runs of the writing flows over the stored tables, each into a fresh folder of the workspace.

The offline catalog decoder stands in for the remote decode service, so these runs need no
network; the flows themselves are the ones used with :class:`~vinrich.operators.lookup.HttpDecoder`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinrich.defaults import MAPPING_COLUMNS, SAMPLE_FRACTION, SAMPLE_SEED
from vinrich.operators import landing, profiling
from vinrich.operators.cleaning import cleaned
from vinrich.operators.lookup import CatalogDecoder
from vinrich.operators.responses import batch_outcomes
from vinrich.plans import flows
from vinrich.plans.key_queries import KEY_SQL, VALID_KEYS_SQL
from vinrich.plans.label_queries import FILTER_MATCHED_SQL, REDUCED_MAPPING_SQL, labeled_sql
from vinrich.plans import landing_queries, response_queries, run_queries, vehicle_queries
from vinrich.sources.mapping_store import MappingStore
from vinrich.sources.tables import decoder_catalog, engine_mapping, inspections, landed_files, lookup_batches, lookup_log
from vinrich.sources.versioned import VersionedTable
from vinrich.workspace import new_folder


def _decoder(spark: SparkSession, folder: str) -> CatalogDecoder:
    return CatalogDecoder(decoder_catalog(spark, folder))


def _or_empty(spark: SparkSession, df: DataFrame | None) -> DataFrame:
    if df is not None:
        return df
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in MAPPING_COLUMNS))


def catalog_answers_sql(keys_sql: str) -> str:
    """The mapping a catalog lookup of ``keys_sql`` yields: greatest tuple per answered key."""
    return f"""
SELECT DISTINCT ON (k.vin_pattern) k.vin_pattern, coalesce(c.displacement_l, '') AS displacement_l,
       coalesce(c.engine_cylinders, '') AS cylinders, coalesce(c.horse_power, '') AS horsepower,
       coalesce(c.fuel_type_primary, '') AS fuel_type
FROM ({keys_sql}) k JOIN decoder_catalog c ON c.vin_pattern = k.vin_pattern
ORDER BY k.vin_pattern, coalesce(c.displacement_l, '') DESC, coalesce(c.engine_cylinders, '') DESC,
         coalesce(c.horse_power, '') DESC, coalesce(c.fuel_type_primary, '') DESC
"""


def export_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """Matched labeled rows written as one Parquet file, read back from the export."""
    out = new_folder(spark, "export")
    return flows.export_labeled(cleaned(inspections(spark, folder)), engine_mapping(spark, folder), out)


EXPORT_LABELED_SQL = FILTER_MATCHED_SQL


def build_mapping(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Engine mapping for every valid key of the inspections, looked up and stored."""
    run = flows.build_mapping(inspections(spark, folder), _decoder(spark, folder), new_folder(spark, "mapping"), limit)
    return _or_empty(spark, run.mapping)


BUILD_MAPPING_SQL = catalog_answers_sql(VALID_KEYS_SQL)


def sample_map_label(spark: SparkSession, folder: str) -> DataFrame:
    """Keys found in a keyed 1% sample are looked up; every row is then labeled."""
    rows = cleaned(inspections(spark, folder))
    return flows.sample_map_label(rows, _decoder(spark, folder), new_folder(spark, "mapping"))


_SAMPLED_KEYS_SQL = f"""
SELECT DISTINCT {KEY_SQL} AS vin_pattern FROM inspection_raw
WHERE CAST(concat('0x', substr(md5('{SAMPLE_SEED}:' || record_number), 1, 8)) AS BIGINT) % 10000
      < {int(SAMPLE_FRACTION * 10000)} AND length({KEY_SQL}) = 9
"""
SAMPLE_MAP_LABEL_SQL = labeled_sql(catalog_answers_sql(_SAMPLED_KEYS_SQL))


def incremental_mapping_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored mapping merged with answers for the keys it lacked."""
    store = MappingStore(spark, new_folder(spark, "mapping-store"))
    return flows.incremental_mapping_upsert(
        inspections(spark, folder), store, _decoder(spark, folder), initial=engine_mapping(spark, folder)
    )


INCREMENTAL_MAPPING_UPSERT_SQL = f"""
WITH stored AS ({REDUCED_MAPPING_SQL})
SELECT * FROM stored
UNION ALL
SELECT * FROM ({catalog_answers_sql(f"SELECT vin_pattern FROM ({VALID_KEYS_SQL}) v WHERE vin_pattern NOT IN (SELECT vin_pattern FROM engine_mapping)")}) n
"""


def mapping_from_lookup_log(spark: SparkSession, folder: str) -> DataFrame:
    """The mapping implied by recorded responses, stored and read back."""
    stored = flows.store_mapping_from_log(lookup_log(spark, folder), new_folder(spark, "mapping"))
    return _or_empty(spark, stored)


MAPPING_FROM_LOOKUP_LOG_SQL = response_queries.MAPPING_FROM_LOOKUP_LOG_SQL


def dedupe_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The stored mapping reduced to one row per key, stored and read back."""
    return flows.store_deduplicated_mapping(engine_mapping(spark, folder), new_folder(spark, "mapping"))


DEDUPE_MAPPING_SQL = REDUCED_MAPPING_SQL


def dedupe_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """One line per record number from its earliest landing, stored and read back."""
    out = new_folder(spark, "deduped")
    deduped = landing.dedupe_records(inspections(spark, folder), landing_queries.DEDUPED_COLUMNS)
    deduped.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


DEDUPE_INSPECTIONS_SQL = landing_queries.DEDUPE_INSPECTIONS_SQL


def quarantine_bad_vins(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with unusable VINs written to a quarantine table; the rest to the accepted table."""
    base = new_folder(spark, "vin-quarantine")
    bad, good = profiling.split_bad_vins(inspections(spark, folder))
    bad.select("record_number", "vin", "source_file", "reason").write.mode("overwrite").parquet(f"{base}/quarantined")
    good.write.mode("overwrite").parquet(f"{base}/accepted")
    return spark.read.parquet(f"{base}/quarantined")


def rejected_header_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of files with a rejected header moved to quarantine; per-file line counts returned."""
    base = new_folder(spark, "header-quarantine")
    manifest = landed_files(spark, folder)
    rejected, accepted = landing.split_rejected_lines(manifest, inspections(spark, folder))
    rejected.write.mode("overwrite").parquet(f"{base}/quarantined")
    cleaned(accepted).write.mode("overwrite").parquet(f"{base}/cleaned")
    return landing.rejected_files(manifest, spark.read.parquet(f"{base}/quarantined"))


def retry_failed_batches(spark: SparkSession, folder: str, max_attempts: int = 3) -> DataFrame:
    """Batches whose latest recorded attempt failed are resent; per-batch outcome afterwards."""
    combined = flows.retry_failed_batches(
        lookup_log(spark, folder), _decoder(spark, folder), new_folder(spark, "lookup-log"), max_attempts
    )
    return batch_outcomes(combined)


def vehicle_register(spark: SparkSession, folder: str) -> DataFrame:
    """The register of vehicles, stored as the newest version of its table."""
    return VersionedTable(spark, new_folder(spark, "vehicle-register")).write(vehicle_queries.vehicle_register(spark, folder))


VEHICLE_REGISTER_SQL = vehicle_queries.VEHICLE_REGISTER_SQL


def resume_lookup_run(spark: SparkSession, folder: str) -> DataFrame:
    """All stopped lookup runs are finished; every run's complete mapping."""
    base = new_folder(spark, "resumed-runs")
    return flows.resume_lookup_runs(
        lookup_batches(spark, folder), lookup_log(spark, folder), _decoder(spark, folder), f"{base}/log", VersionedTable(spark, f"{base}/mappings"), "resume")


RESUME_LOOKUP_RUN_SQL = run_queries.RESUME_LOOKUP_RUN_SQL
