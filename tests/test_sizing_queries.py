"""Approximate queries checked against exact answers computed in DuckDB, within their bounds."""

import pytest

from tests.oracle import duck
from vinrich.plans import sizing_queries as sq

KEY = "upper(substr(vin, 1, 8) || substr(vin, 10, 1))"


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_within_five_percent(spark, folder):
    con = duck(folder)
    keys, vins = con.execute(
        f"SELECT count(DISTINCT CASE WHEN length({KEY}) = 9 THEN {KEY} END), count(DISTINCT vin) FROM inspection_raw"
    ).fetchall()[0]
    row = sq.approx_distinct_patterns(spark, folder).collect()[0]
    assert abs(row.est_patterns - keys) <= 0.05 * keys
    assert abs(row.est_vins - vins) <= 0.05 * vins


def test_heavy_hitters_bounds(spark, folder):
    con = duck(folder)
    shares = dict(
        con.execute(
            f"SELECT {KEY}, count(*) / (SELECT count(*) FROM inspection_raw) FROM inspection_raw "
            f"WHERE length({KEY}) = 9 GROUP BY 1"
        ).fetchall()
    )
    got = {r.vin_pattern: r.est_share for r in sq.heavy_hitter_patterns(spark, folder).collect()}
    for k, s in shares.items():
        if s >= 0.01:
            assert k in got
    for k, est in got.items():
        assert shares[k] >= 0.005
        assert abs(est - shares[k]) <= 0.001


def test_match_rate_within_bound(spark, folder):
    con = duck(folder)
    exact = con.execute(
        f"SELECT count(*) FILTER (WHERE {KEY} IN (SELECT vin_pattern FROM engine_mapping)) / count(*) FROM inspection_raw"
    ).fetchall()[0][0]
    est = sq.approx_match_rate(spark, folder).collect()[0].est_match_rate
    assert abs(est - exact) <= 0.01


def test_size_quantiles_ranks(spark, folder):
    con = duck(folder)
    sizes = sorted(
        r[0]
        for r in con.execute(
            f"SELECT count(*) FROM inspection_raw WHERE length({KEY}) = 9 GROUP BY {KEY}"
        ).fetchall()
    )
    k = len(sizes)
    got = {r.q: r.value for r in sq.pattern_size_quantiles(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == sizes[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, s in enumerate(sizes) if s == got[q]]
        assert ranks and min(abs(r - q * k) for r in ranks) <= 0.01 * k + 1
