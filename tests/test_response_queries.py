import pytest

from tests.oracle import assert_same, duck
from vinrich.plans import response_queries as rq

CASES = [
    (rq.parse_results, rq.PARSE_RESULTS_SQL),
    (rq.filter_valid_results, rq.FILTER_VALID_RESULTS_SQL),
    (rq.result_pattern, rq.RESULT_PATTERN_SQL),
    (rq.normalize_attributes, rq.NORMALIZE_ATTRIBUTES_SQL),
    (rq.skip_failed_batches, rq.SKIP_FAILED_BATCHES_SQL),
    (rq.log_mapping, rq.MAPPING_FROM_LOOKUP_LOG_SQL),
    (rq.label_from_lookup_log, rq.LABEL_FROM_LOOKUP_LOG_SQL),
    (rq.lookup_failure_report, rq.LOOKUP_FAILURE_REPORT_SQL),
    (rq.batch_retry_outcome, rq.BATCH_RETRY_OUTCOME_SQL),
    (rq.pending_batches_after_stop, rq.PENDING_BATCHES_AFTER_STOP_SQL),
    (rq.response_field_coverage, rq.RESPONSE_FIELD_COVERAGE_SQL),
    (rq.conflicting_answers, rq.CONFLICTING_ANSWERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), duck(folder), sql)
