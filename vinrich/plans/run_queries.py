"""Reports on lookup runs, with SQL that states the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinrich.defaults import ATTRIBUTES
from vinrich.operators import lookup_runs
from vinrich.plans.response_queries import PARSED_SQL
from vinrich.sources.tables import lookup_batches, lookup_log


def lookup_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each lookup run got."""
    return lookup_runs.run_report(lookup_batches(spark, folder), lookup_log(spark, folder))


LOOKUP_RUN_REPORT_SQL = f"""
WITH {PARSED_SQL},
requests AS (SELECT batch_id, count(*) AS n, bool_or(error IS NULL) AS ok, min(sent_at) AS f, max(sent_at) AS l FROM outcome GROUP BY 1),
tokens AS (SELECT run_id, unnest(string_split(payload, ';')) AS token FROM lookup_batches),
asked AS (SELECT DISTINCT run_id, upper(substr(token, 1, 8) || substr(token, 10, 1)) AS key FROM tokens WHERE length(token) >= 10),
echoed AS (SELECT DISTINCT run_id, vin_pattern AS key FROM answered JOIN lookup_log USING (request_id) JOIN lookup_batches USING (batch_id)),
keys AS (SELECT run_id, count(*) AS n_keys, count(echoed.key) AS n_keys_answered FROM asked LEFT JOIN echoed USING (run_id, key) GROUP BY 1),
runs AS (SELECT run_id, count(*) AS n_batches, count(n) AS n_sent, count(*) FILTER (WHERE ok) AS n_ok, coalesce(sum(n), 0) AS n_requests,
                min(f) AS first_sent_at, max(l) AS last_sent_at
         FROM lookup_batches LEFT JOIN requests USING (batch_id) GROUP BY 1)
SELECT run_id, n_batches, n_sent, n_ok, n_requests, coalesce(n_keys, 0), coalesce(n_keys_answered, 0), first_sent_at, last_sent_at, n_ok = n_batches
FROM runs LEFT JOIN keys USING (run_id)
"""

_BEST = ", ".join(f"{a} DESC" for a in ATTRIBUTES)
RESUME_LOOKUP_RUN_SQL = f"""
WITH {PARSED_SQL},
recorded AS (SELECT run_id, vin_pattern, {', '.join(ATTRIBUTES)} FROM answered JOIN lookup_log USING (request_id) JOIN lookup_batches USING (batch_id)),
tokens AS (SELECT run_id, unnest(string_split(payload, ';')) AS token FROM lookup_batches
           WHERE batch_id NOT IN (SELECT batch_id FROM outcome WHERE error IS NULL)),
sent AS (SELECT run_id, vin_pattern, coalesce(displacement_l, '') AS displacement_l, coalesce(engine_cylinders, '') AS cylinders,
                coalesce(horse_power, '') AS horsepower, coalesce(fuel_type_primary, '') AS fuel_type
         FROM tokens JOIN decoder_catalog ON vin_pattern = upper(substr(token, 1, 8) || substr(token, 10, 1)))
SELECT DISTINCT ON (run_id, vin_pattern) * FROM (SELECT * FROM recorded UNION ALL SELECT * FROM sent) a ORDER BY run_id, vin_pattern, {_BEST}
"""
