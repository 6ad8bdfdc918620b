import pytest

from tests.oracle import assert_same, duck
from vinrich.plans import key_queries as q

CASES = [
    (q.vin_pattern, q.VIN_PATTERN_SQL),
    (q.distinct_vins, q.DISTINCT_VINS_SQL),
    (q.distinct_patterns, q.DISTINCT_PATTERNS_SQL),
    (q.cap_patterns, q.CAP_PATTERNS_SQL),
    (q.lookup_token, q.LOOKUP_TOKEN_SQL),
    (q.batch_payloads, q.BATCH_PAYLOADS_SQL),
    (q.capped_lookup_batches, q.CAPPED_LOOKUP_BATCHES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), duck(folder), sql)
