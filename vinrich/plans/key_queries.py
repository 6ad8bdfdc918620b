"""Key discovery over the landed inspections: keys, distinct values, caps, tokens, payloads.

Each function takes a session and the folder holding the stored tables and returns a lazy
DataFrame. The SQL constants state the same results for DuckDB over the same tables and are
used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrich.defaults import BATCH_SIZE, LOOKUP_CAP, MODEL_YEAR
from vinrich.functions.keys import vin_pattern as pattern_of
from vinrich.operators import keys as key_ops
from vinrich.sources.tables import inspections

# Lookup key of a VIN in DuckDB; `||` yields NULL for a NULL VIN, as Spark's concat does.
KEY_SQL = "upper(substr(vin, 1, 8) || substr(vin, 10, 1))"


def vin_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Every inspection line with its lookup key."""
    raw = inspections(spark, folder)
    return raw.select("record_number", "vin", pattern_of("vin").alias("vin_pattern"))


VIN_PATTERN_SQL = f"SELECT record_number, vin, {KEY_SQL} AS vin_pattern FROM inspection_raw"


def distinct_vins(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct VIN values exactly as written."""
    return key_ops.distinct_vins(inspections(spark, folder))


DISTINCT_VINS_SQL = "SELECT DISTINCT vin FROM inspection_raw"


def distinct_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lookup keys, null and malformed ones included."""
    return key_ops.distinct_patterns(inspections(spark, folder))


DISTINCT_PATTERNS_SQL = f"SELECT DISTINCT {KEY_SQL} AS vin_pattern FROM inspection_raw"

VALID_KEYS_SQL = f"SELECT DISTINCT {KEY_SQL} AS vin_pattern FROM inspection_raw WHERE length({KEY_SQL}) = 9"


def cap_patterns(spark: SparkSession, folder: str, limit: int | None = LOOKUP_CAP) -> DataFrame:
    """A repeatable capped selection of valid keys, ranked by md5 of the key then key."""
    return key_ops.cap_patterns(key_ops.valid_patterns(inspections(spark, folder)), limit)


CAP_PATTERNS_SQL = f"""
SELECT vin_pattern, rank FROM (
  SELECT vin_pattern, row_number() OVER (ORDER BY md5(vin_pattern), vin_pattern) AS rank
  FROM ({VALID_KEYS_SQL}) k)
WHERE rank <= {LOOKUP_CAP}
"""


def lookup_token(spark: SparkSession, folder: str, model_year: str = MODEL_YEAR) -> DataFrame:
    """The service token of each distinct valid key."""
    return key_ops.tokens(key_ops.valid_patterns(inspections(spark, folder)), model_year)


LOOKUP_TOKEN_SQL = f"""
SELECT vin_pattern, substr(vin_pattern, 1, 8) || '*' || substr(vin_pattern, 9, 1) || ',{MODEL_YEAR}' AS token
FROM ({VALID_KEYS_SQL}) k
"""


def batch_payloads(spark: SparkSession, folder: str, size: int = BATCH_SIZE, buckets: int = 1) -> DataFrame:
    """Request payloads of at most ``size`` tokens covering every valid key once."""
    keys = key_ops.valid_patterns(inspections(spark, folder))
    return key_ops.batch_payloads(keys, size, buckets).select("batch_id", "n_keys", "payload")


def _payload_sql(keys_sql: str) -> str:
    return f"""
SELECT batch_id, CAST(count(*) AS INTEGER) AS n_keys,
       string_agg(substr(vin_pattern, 1, 8) || '*' || substr(vin_pattern, 9, 1) || ',{MODEL_YEAR}', ';'
                  ORDER BY vin_pattern) AS payload
FROM (SELECT vin_pattern, CAST((row_number() OVER (ORDER BY vin_pattern) - 1) // {BATCH_SIZE} AS BIGINT) AS batch_id
      FROM ({keys_sql}) k) n
GROUP BY batch_id
"""


BATCH_PAYLOADS_SQL = _payload_sql(VALID_KEYS_SQL)


def capped_lookup_batches(spark: SparkSession, folder: str, limit: int | None = LOOKUP_CAP) -> DataFrame:
    """Request payloads of a capped lookup run: the capped keys, batched in key order."""
    capped = cap_patterns(spark, folder, limit)
    return key_ops.batch_payloads(capped).select("batch_id", "n_keys", "payload")


CAPPED_LOOKUP_BATCHES_SQL = _payload_sql(f"SELECT vin_pattern FROM ({CAP_PATTERNS_SQL}) c")
