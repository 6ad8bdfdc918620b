import pytest

from tests.oracle import assert_same, duck
from vinrich.plans import label_queries as lq
from vinrich.plans import profile_queries as pq

CASES = [
    (lq.label_left_join, lq.LABEL_LEFT_JOIN_SQL),
    (lq.filter_matched, lq.FILTER_MATCHED_SQL),
    (lq.match_count, lq.MATCH_COUNT_SQL),
    (lq.dataset_profile, lq.DATASET_PROFILE_SQL),
    (lq.sample_rows, lq.SAMPLE_ROWS_SQL),
    (lq.relabel_idempotent, lq.RELABEL_IDEMPOTENT_SQL),
    (lq.unmatched_patterns, lq.UNMATCHED_PATTERNS_SQL),
    (lq.matched_by_fuel_type, lq.MATCHED_BY_FUEL_TYPE_SQL),
    (lq.blank_attribute_rates, lq.BLANK_ATTRIBUTE_RATES_SQL),
    (lq.match_rate_by_month, lq.MATCH_RATE_BY_MONTH_SQL),
    (lq.fail_rate_by_engine, lq.FAIL_RATE_BY_ENGINE_SQL),
    (pq.top_patterns, pq.TOP_PATTERNS_SQL),
    (pq.vehicles_per_pattern, pq.VEHICLES_PER_PATTERN_SQL),
    (pq.vin_quality_report, pq.VIN_QUALITY_REPORT_SQL),
    (pq.bad_vins, pq.QUARANTINE_BAD_VINS_SQL),
    (pq.mapping_duplicates, pq.MAPPING_DUPLICATES_SQL),
    (pq.reduced_mapping, pq.DEDUPE_MAPPING_SQL),
    (pq.catalog_drift, pq.CATALOG_DRIFT_SQL),
    (pq.model_year_mismatch, pq.MODEL_YEAR_MISMATCH_SQL),
    (pq.match_rate_by_make, pq.MATCH_RATE_BY_MAKE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), duck(folder), sql)


def test_label_without_broadcast_matches_duckdb(spark, sf001):
    from vinrich.operators.cleaning import cleaned
    from vinrich.operators.labeling import label
    from vinrich.sources.tables import engine_mapping, inspections

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = label(cleaned(inspections(spark, sf001)), engine_mapping(spark, sf001))
        assert_same(df, duck(sf001), lq.LABEL_LEFT_JOIN_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_previews_take_input_rows(spark, sf001):
    from collections import Counter

    con = duck(sf001)
    cleaned_rows = Counter(tuple(r) for r in con.execute(lq.CLEANED_SQL).fetchall())
    got = Counter(tuple(r) for r in lq.preview(spark, sf001).collect())
    assert sum(got.values()) == 10 and not got - cleaned_rows
    ordered = [r.record_number for r in lq.preview(spark, sf001, 10, "record_number").collect()]
    assert ordered == sorted(r[0] for r in con.execute(lq.CLEANED_SQL).fetchall())[:10]
    labeled = Counter(tuple(r) for r in con.execute(lq.FILTER_MATCHED_SQL).fetchall())
    matched = Counter(tuple(r) for r in lq.preview_matched(spark, sf001).collect())
    assert sum(matched.values()) == 10 and not matched - labeled
