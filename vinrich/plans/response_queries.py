"""Queries over the recorded decode requests: parsing, outcomes, retries and field drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrich.defaults import ATTRIBUTES
from vinrich.operators import history, responses
from vinrich.operators.cleaning import cleaned
from vinrich.operators.labeling import label, matched
from vinrich.plans.key_queries import KEY_SQL
from vinrich.sources.tables import inspections, lookup_log
from vinrich.sources.versioned import VersionedTable
from vinrich.workspace import new_folder

# Requests with their outcome and parsed Results array, as DuckDB sees them.
PARSED_SQL = """
parsed AS (
  SELECT *,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
  FROM lookup_log),
outcome AS (
  SELECT *,
         CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http'
              WHEN NOT is_obj THEN 'parse' END AS error,
         CASE WHEN is_obj AND json_type(body, '$.Results') = 'ARRAY' THEN json_extract(body, '$.Results') END AS res
  FROM parsed),
all_items AS (
  SELECT request_id, batch_id, error, CAST(pos AS INTEGER) AS item_pos, json_extract(res, '$[' || pos || ']') AS item
  FROM (SELECT *, unnest(range(CAST(json_array_length(res) AS BIGINT))) AS pos FROM outcome WHERE res IS NOT NULL) e),
items AS (
  SELECT request_id, batch_id, error, item_pos, item,
         json_extract_string(item, '$.VIN') AS "VIN",
         json_extract_string(item, '$.DisplacementL') AS "DisplacementL",
         json_extract_string(item, '$.EngineCylinders') AS "EngineCylinders",
         json_extract_string(item, '$.HorsePower') AS "HorsePower",
         json_extract_string(item, '$.FuelTypePrimary') AS "FuelTypePrimary"
  FROM all_items WHERE json_type(item) = 'OBJECT'),
valid AS (SELECT * FROM items WHERE "VIN" IS NOT NULL AND length("VIN") >= 10),
answered AS (
  SELECT request_id, item_pos, upper(substr("VIN", 1, 8) || substr("VIN", 10, 1)) AS vin_pattern,
         coalesce("DisplacementL", '') AS displacement_l, coalesce("EngineCylinders", '') AS cylinders,
         coalesce("HorsePower", '') AS horsepower, coalesce("FuelTypePrimary", '') AS fuel_type
  FROM valid WHERE error IS NULL),
log_mapping AS (
  SELECT DISTINCT ON (vin_pattern) vin_pattern, displacement_l, cylinders, horsepower, fuel_type
  FROM answered
  ORDER BY vin_pattern, displacement_l DESC, cylinders DESC, horsepower DESC, fuel_type DESC)
"""


def _with(sql: str) -> str:
    return "WITH " + PARSED_SQL + sql


def parse_results(spark: SparkSession, folder: str) -> DataFrame:
    """One row per object item of every parseable Results array."""
    return responses.result_items(lookup_log(spark, folder))


ITEM_COLUMNS = 'request_id, batch_id, item_pos, "VIN", "DisplacementL", "EngineCylinders", "HorsePower", "FuelTypePrimary"'
PARSE_RESULTS_SQL = _with(f"SELECT {ITEM_COLUMNS} FROM items")


def filter_valid_results(spark: SparkSession, folder: str) -> DataFrame:
    """Result items whose echoed VIN can rebuild a key."""
    return responses.valid_items(parse_results(spark, folder))


FILTER_VALID_RESULTS_SQL = _with(f"SELECT {ITEM_COLUMNS} FROM valid")


def result_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """The key rebuilt from each valid item's echoed VIN."""
    valid = responses.valid_items(parse_results(spark, folder))
    return responses.with_result_pattern(valid).select("request_id", "item_pos", "VIN", "vin_pattern")


RESULT_PATTERN_SQL = _with(
    'SELECT request_id, item_pos, "VIN", upper(substr("VIN", 1, 8) || substr("VIN", 10, 1)) AS vin_pattern FROM valid'
)


def normalize_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid item in the mapping's five text columns, blanks for unknown values."""
    return responses.normalized_items(responses.valid_items(parse_results(spark, folder)))


NORMALIZE_ATTRIBUTES_SQL = _with(
    """SELECT request_id, item_pos, upper(substr("VIN", 1, 8) || substr("VIN", 10, 1)) AS vin_pattern,
       coalesce("DisplacementL", '') AS displacement_l, coalesce("EngineCylinders", '') AS cylinders,
       coalesce("HorsePower", '') AS horsepower, coalesce("FuelTypePrimary", '') AS fuel_type FROM valid"""
)


def skip_failed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Status, error and item count of every recorded request."""
    return responses.request_status(lookup_log(spark, folder))


SKIP_FAILED_BATCHES_SQL = _with(
    """SELECT request_id, batch_id, attempt, CASE WHEN error IS NULL THEN 'ok' ELSE 'failed' END AS status, error,
       CASE WHEN error IS NULL THEN CAST(coalesce(json_array_length(res), 0) AS INTEGER) END AS n_items
FROM outcome"""
)


def log_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The mapping implied by the recorded successful responses (not stored)."""
    return responses.mapping_from_log(lookup_log(spark, folder))


MAPPING_FROM_LOOKUP_LOG_SQL = _with("SELECT * FROM log_mapping")


def label_from_lookup_log(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned inspections labeled with the mapping from recorded responses, matched rows only.

    The mapping is derived once and stored in the workspace; labeling reads the stored copy, so
    the responses are parsed once whatever the join strategy needs.
    """
    path = new_folder(spark, "log-mapping")
    responses.mapping_from_log(lookup_log(spark, folder)).write.parquet(path)
    mapping = spark.read.parquet(path)
    labeled = matched(label(cleaned(inspections(spark, folder)), mapping))
    return labeled.select("vin_pattern", "record_number", "vin", *ATTRIBUTES)


LABEL_FROM_LOOKUP_LOG_SQL = _with(
    f"""SELECT m.vin_pattern, i.record_number, i.vin, m.displacement_l, m.cylinders, m.horsepower, m.fuel_type
FROM inspection_raw i JOIN log_mapping m ON m.vin_pattern = {KEY_SQL.replace('vin', 'i.vin')}"""
)


def lookup_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per day by outcome, with retries and mean latency."""
    return responses.failure_report(lookup_log(spark, folder))


LOOKUP_FAILURE_REPORT_SQL = _with(
    """SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE error IS NULL) AS n_ok, count(*) FILTER (WHERE error = 'timeout') AS n_timeout,
       count(*) FILTER (WHERE error = 'http') AS n_http, count(*) FILTER (WHERE error = 'parse') AS n_parse,
       count(*) FILTER (WHERE attempt > 1) AS n_retries, avg(elapsed_ms) AS mean_elapsed_ms
FROM outcome GROUP BY 1"""
)


def batch_retry_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per batch and whether it ever and finally succeeded."""
    return responses.batch_outcomes(lookup_log(spark, folder))


BATCH_RETRY_OUTCOME_SQL = _with(
    """SELECT batch_id, count(*) AS attempts, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       bool_or(error IS NULL) AS ever_ok,
       arg_max(error IS NULL, (attempt, request_id)) AS final_ok,
       CAST(len(string_split(arg_max(payload, (attempt, request_id)), ';')) AS INTEGER) AS n_tokens
FROM outcome GROUP BY batch_id"""
)


def pending_batches_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Batches whose latest attempt failed, to resend on restart."""
    return responses.pending_batches(lookup_log(spark, folder))


PENDING_BATCHES_AFTER_STOP_SQL = _with(
    """SELECT batch_id, payload, attempts, request_id AS last_request_id, error AS last_error FROM (
  SELECT *, count(*) OVER (PARTITION BY batch_id) AS attempts,
         row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC, request_id DESC) AS rn
  FROM outcome) t
WHERE rn = 1 AND error IS NOT NULL"""
)


def response_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each field the mapping reads is missing, null, blank, numeric or text."""
    return responses.field_coverage(lookup_log(spark, folder))


RESPONSE_FIELD_COVERAGE_SQL = _with(
    "\nUNION ALL\n".join(
        f"""SELECT '{f}' AS field, count(*) AS n_items,
       count(*) FILTER (WHERE json_type(item, '$.{f}') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(item, '$.{f}') = 'NULL') AS n_null,
       count(*) FILTER (WHERE json_type(item, '$.{f}') = 'VARCHAR' AND json_extract_string(item, '$.{f}') = '') AS n_empty,
       count(*) FILTER (WHERE json_type(item, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
       count(*) FILTER (WHERE json_type(item, '$.{f}') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                          AND NOT (json_type(item, '$.{f}') = 'VARCHAR' AND json_extract_string(item, '$.{f}') = '')) AS n_text
FROM items"""
        for f in ("VIN", "DisplacementL", "EngineCylinders", "HorsePower", "FuelTypePrimary")
    )
)


def conflicting_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Keys answered with different specifications across responses."""
    return responses.conflicting_answers(lookup_log(spark, folder))


CONFLICTING_ANSWERS_SQL = _with(
    """SELECT vin_pattern, count(*) AS n_items,
       count(DISTINCT displacement_l || chr(1) || cylinders || chr(1) || horsepower || chr(1) || fuel_type) AS n_tuples
FROM answered GROUP BY 1 HAVING n_tuples > 1"""
)



def mapping_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each key's specifications, stored as a table and read back."""
    table = VersionedTable(spark, new_folder(spark, "mapping-history"))
    return table.write(history.mapping_history(lookup_log(spark, folder)))


_ANSWER = ", ".join(f"'{a}': {a}" for a in ATTRIBUTES)
MAPPING_HISTORY_SQL = _with(f""",
best AS (SELECT request_id, vin_pattern, max({{{_ANSWER}}}) AS answer FROM answered GROUP BY ALL),
marked AS (SELECT best.*, sent_at, answer IS DISTINCT FROM lag(answer) OVER k AS begins FROM best JOIN lookup_log USING (request_id)
           WINDOW k AS (PARTITION BY vin_pattern ORDER BY sent_at, request_id)),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY vin_pattern ORDER BY sent_at, request_id) AS version FROM marked),
versions AS (SELECT vin_pattern, version, any_value(answer) AS answer, min(sent_at) AS valid_from, count(*) AS n_answers FROM numbered GROUP BY ALL)
SELECT vin_pattern, CAST(version AS BIGINT) AS version, {', '.join(f"answer.{a}" for a in ATTRIBUTES)}, valid_from,
       lead(valid_from) OVER (PARTITION BY vin_pattern ORDER BY version) AS valid_to, n_answers FROM versions
""")
