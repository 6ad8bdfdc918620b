import pytest

from tests.oracle import assert_same, duck
from vinrich.plans import storage_queries as sq

CASES = [
    (sq.parquet_scan, sq.PARQUET_SCAN_SQL),
    (sq.drop_columns, sq.DROP_COLUMNS_SQL),
    (sq.select_vin_column, sq.SELECT_VIN_COLUMN_SQL),
    (sq.compacted_parquet_sink, sq.COMPACTED_PARQUET_SINK_SQL),
    (sq.single_file_sink, sq.SINGLE_FILE_SINK_SQL),
    (sq.mapping_sink, sq.MAPPING_SINK_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), duck(folder), sql)


def test_batch_lookup_sends_every_valid_key_once(spark, sf001):
    log = sq.batch_lookup(spark, sf001).collect()
    con = duck(sf001)
    keys = {r[0] for r in con.execute(
        "SELECT DISTINCT upper(substr(vin, 1, 8) || substr(vin, 10, 1)) FROM inspection_raw "
        "WHERE length(upper(substr(vin, 1, 8) || substr(vin, 10, 1))) = 9").fetchall()}
    tokens = [t for r in log for t in r.payload.split(";")]
    assert len(tokens) == len(set(tokens)) == len(keys)
    assert {t[:8] + t[9] for t in tokens} == keys
    assert all(r.http_status == 200 and len(r.payload.split(";")) <= 50 for r in log)
