import pytest

from tests.oracle import assert_same, duck
from vinrich.plans import landing_queries as lq

CASES = [
    (lq.landed_file_reconciliation, lq.LANDED_FILE_RECONCILIATION_SQL),
    (lq.rejected_header_files, lq.REJECTED_HEADER_FILES_SQL),
    (lq.deduped_inspections, lq.DEDUPE_INSPECTIONS_SQL),
    (lq.resent_files, lq.RESENT_FILES_SQL),
    (lq.parse_inspection_dates, lq.PARSE_INSPECTION_DATES_SQL),
    (lq.late_inspections, lq.LATE_INSPECTIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), duck(folder), sql)
