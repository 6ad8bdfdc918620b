"""The building blocks of the flows as queries: scans, column selection and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinrich.operators import keys as key_ops
from vinrich.operators.cleaning import cleaned, drop_columns as drop_listed
from vinrich.operators.lookup import CatalogDecoder, run_lookup
from vinrich.plans import flows
from vinrich.plans.label_queries import CLEANED_SQL
from vinrich.plans.response_queries import MAPPING_FROM_LOOKUP_LOG_SQL
from vinrich.sources.sinks import write_compacted, write_files
from vinrich.sources.tables import decoder_catalog, inspections, lookup_log, table_path
from vinrich.workspace import new_folder


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored inspection lines, read from Parquet."""
    return spark.read.parquet(table_path(folder, "inspection_raw"))


PARQUET_SCAN_SQL = "SELECT * FROM inspection_raw"


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection lines without the administrative drop-list columns (landing columns kept)."""
    return drop_listed(inspections(spark, folder))


DROP_COLUMNS_SQL = (
    "SELECT record_number, vin, inspection_date, model_year, vehicle_make, fuel_type_code, odometer_reading, "
    "zip_code, inspection_result, wheel_removed_5, source_file, landed_at FROM inspection_raw"
)


def select_vin_column(spark: SparkSession, folder: str) -> DataFrame:
    """The VIN column alone (``VIN`` when a column has exactly that name, else ``vin``)."""
    raw = inspections(spark, folder)
    return raw.select(key_ops.vin_column(raw))


SELECT_VIN_COLUMN_SQL = "SELECT vin FROM inspection_raw"


def compacted_parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows written in at most ten part files, read back."""
    out = new_folder(spark, "compacted")
    write_compacted(cleaned(inspections(spark, folder)), out)
    return spark.read.parquet(out)


COMPACTED_PARQUET_SINK_SQL = CLEANED_SQL


def single_file_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows written as one part file, read back."""
    out = new_folder(spark, "single-file")
    write_files(cleaned(inspections(spark, folder)), out, 1)
    return spark.read.parquet(out)


SINGLE_FILE_SINK_SQL = CLEANED_SQL


def mapping_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The mapping derived from recorded responses, stored (nothing when empty) and read back."""
    stored = flows.store_mapping_from_log(lookup_log(spark, folder), new_folder(spark, "mapping"))
    return stored if stored is not None else flows.empty_mapping(spark)


MAPPING_SINK_SQL = MAPPING_FROM_LOOKUP_LOG_SQL


def batch_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Request log of one lookup of every valid key, answered by the offline catalog decoder."""
    keys = key_ops.valid_patterns(inspections(spark, folder))
    batches = key_ops.batch_payloads(keys)
    log = run_lookup(batches, CatalogDecoder(decoder_catalog(spark, folder)), new_folder(spark, "lookup-log"))
    return log.select("batch_id", "attempt", "payload", "http_status", "body")
