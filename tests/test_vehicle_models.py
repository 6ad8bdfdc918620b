"""Mileage, corrected VINs, mapping history and failure risk: against reference SQL and on small made-up tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from vinrich.operators import failure_risk, history, vehicles, vin_correction
from vinrich.plans import response_queries, vehicle_queries

UTC = dt.timezone.utc
MAPPING = "vin_pattern string, displacement_l string, cylinders string, horsepower string, fuel_type string"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_and_corrections_match_duckdb(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(response_queries.mapping_history(spark, folder), duck(folder), response_queries.MAPPING_HISTORY_SQL)
    assert_same(vehicle_queries.correct_mistyped_vins(spark, folder), duck(folder), vehicle_queries.CORRECT_MISTYPED_VINS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mileage_matches_duckdb(spark, request, which):
    """Sums of fractions depend on their order in the last digits, so distances are compared to a thousandth."""
    folder = request.getfixturevalue(which)
    got = vehicle_queries.monthly_mileage_by_fuel(spark, folder).withColumn("distance", F.round("distance", 3))
    assert_same(got, duck(folder), f"SELECT * REPLACE (round(distance, 3) AS distance) FROM ({vehicle_queries.MONTHLY_MILEAGE_BY_FUEL_SQL})")


def test_mileage_is_spread_over_months(spark):
    vin = "1AB2C3D4E5F6G7H8J"  # made up, like all rows here
    readings = [("2024-01-31T00:00:00", "100"), ("2024-02-01T00:00:00", "110"), ("2024-03-02T00:00:00", "140"), ("2024-03-02T00:00:00", "120"),
                ("2024-04-01T00:00:00", "90"), ("04/03/2024", "90"), ("2024-06-01T00:00:00", "0")]
    raw = spark.createDataFrame([(vin, at, odometer, dt.datetime(2025, 1, 1, tzinfo=UTC)) for at, odometer in readings],
                                "vin string, inspection_date string, odometer_reading string, landed_at timestamp")
    got = {(str(r.month), r.fuel_type): (r.n_vehicles, round(r.distance, 9)) for r in
           vehicles.monthly_mileage(raw, spark.createDataFrame([("1AB2C3D45", "", "", "", "Gas")], MAPPING)).collect()}
    assert got == {("2024-01-01", "Gas"): (1, 10), ("2024-02-01", "Gas"): (1, 29), ("2024-03-01", "Gas"): (1, 1), ("2024-04-01", "Gas"): (1, 0)}


def test_corrections_need_a_single_candidate(spark):
    good = "1AB2C3D4E5F6G7H8J"  # made-up VINs
    near = good[:-1] + "K"
    cases = {" " + good.lower() + " ": (1, good), good[:-1] + "O": (2, None), "I" + good[1:]: (1, good), "É" + good[1:]: (1, good), good[1:]: (1, good),
             good[:-1]: (2, None), good + "O": (1, good), good[:8] + "4" + good[8:]: (1, good), "II" + good[2:]: (0, None), "": (0, None),
             "  9ZZ2C3D4E5F6G7H8J": (1, "9ZZ2C3D4E5F6G7H8J"), good + "\n": (1, good), good[:-2] + "\n": (0, None)}
    raw = spark.createDataFrame([(str(k), "f", v) for k, v in enumerate([good, good.lower(), near, None, *cases, *cases])], "record_number string, source_file string, vin string")
    rows = vin_correction.correct_mistyped_vins(raw).collect()
    assert {r.vin: (r.n_candidates, r.corrected_vin) for r in rows} == cases and len(rows) == 2 * len(cases)


def test_an_answer_that_comes_back_is_a_new_version(spark, monkeypatch):
    days = [0, 1, 40, 41, 100, 100, 200]
    bodies = ['{"Results": [{"VIN": "1AB2C3D4*5", "HorsePower": %s}]}' % power for power in (1, 1, 1, 2, '1}, {"VIN": "1ab2c3d4*5"', "2.50", "2.50")]
    log = spark.createDataFrame([(f"q{k}", dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=d), 200, body) for k, (d, body) in enumerate(zip(days, bodies))]
                                + [("q9", dt.datetime(2024, 1, 3, tzinfo=UTC), 500, bodies[3])], "request_id string, sent_at timestamp, http_status int, body string")
    run = lambda: [(r.version, r.horsepower, (r.valid_from - dt.datetime(2024, 1, 1)).days, r.n_answers) for r in history.mapping_history(log).orderBy("version").collect()]
    assert run() == [(1, "1", 0, 3), (2, "2", 41, 1), (3, "1", 100, 1), (4, "2.50", 100, 2)]
    monkeypatch.setattr(history, "_STRETCH", 10**9)
    assert len(run()) == 4


def _newton(x, y):
    """Weights of a penalised logistic regression, by plain Newton steps."""
    x = np.hstack([np.ones((len(x), 1)), x])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    return w


def test_risk_equals_a_plain_regression(spark):
    rng = np.random.default_rng(1)
    keys = {"1AB2C3D4%d" % k: (str(k % 3), str(k % 2), "9", "Gas" if k < 4 else "") for k in range(6)}  # made up
    rows = []
    for k in range(400):
        key = "1AB2C3D4%d" % rng.integers(7)  # the last key has no specifications
        year = [None, "2001", "2002", "null"][rng.integers(4)] if k < 300 else [None, "2001", "1999"][rng.integers(3)]
        failed = rng.random() < 0.2 + 0.1 * int(key[-1])
        rows.append((f"r{k}", key[:8] + "x" + key[8] + "0000000", year, "FAIL" if failed else "PASS", dt.datetime(2024 if k < 300 else 2025, 1, 1, tzinfo=UTC)))
    schema = "record_number string, vin string, model_year string, inspection_result string, landed_at timestamp"
    # Sent again later, earlier inspections stay in training.
    again = [(*r[:4], dt.datetime(2025, 6, 1, tzinfo=UTC)) for r in rows[:50]]
    raw, mapping = spark.createDataFrame(rows + again, schema), spark.createDataFrame([(k, *v) for k, v in keys.items()], MAPPING)
    got = {r.record_number: (r.failed, r.risk) for r in failure_risk.failure_risk(raw, mapping).collect()}
    values = lambda r: (*[(n, keys[r[1][:8] + r[1][9]][n]) for n in (0, 1, 3)], (4, r[2]))
    known = [r for r in rows if r[1][:8] + r[1][9] in keys]
    train, later = [r for r in known if r[4].year == 2024], [r for r in known if r[4].year == 2025]
    columns = sorted({v for r in train for v in values(r)}, key=str)
    matrix = lambda part: np.array([[float(c in values(r)) for c in columns] for r in part])
    w = _newton(matrix(train), np.array([r[3] == "FAIL" for r in train], float))
    want = 1 / (1 + np.exp(-(w[0] + matrix(later) @ w[1:])))
    assert set(got) == {r[0] for r in later}
    assert all(got[r[0]][0] == (r[3] == "FAIL") and abs(got[r[0]][1] - p) < 1e-6 for r, p in zip(later, want))
    passed = raw.where("inspection_result = 'PASS' OR landed_at >= '2025-01-01'")
    assert {r.risk for r in failure_risk.failure_risk(passed, mapping).collect()} == {None}
    assert failure_risk.failure_risk(raw.limit(0), mapping).count() == 0
