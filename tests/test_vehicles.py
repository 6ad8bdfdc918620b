"""Vehicle histories: against reference SQL on the stored tables, and on small made-up ones."""

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from vinrich.operators import vehicles
from vinrich.plans import flow_queries, vehicle_queries

CASES = [
    (vehicle_queries.odometer_rollbacks, vehicle_queries.ODOMETER_ROLLBACKS_SQL),
    (vehicle_queries.repair_after_failure, vehicle_queries.REPAIR_AFTER_FAILURE_SQL),
    (flow_queries.vehicle_register, flow_queries.VEHICLE_REGISTER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), duck(folder), sql)


SCHEMA = "vin string, record_number string, inspection_date string, odometer_reading string, inspection_result string, landed_at timestamp"
VIN = "1ab2c3d4e5f6g7h8j"  # made up
LANDED = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def raw(spark):
    # A made-up history: ties, repeated lines, both cases of the VIN, unusable readings, and dates after landing.
    rows = [
        (VIN, "r0", "2024-01-01T00:00:00", "500", "FAIL"), (VIN.upper(), "r0", "2024-01-01T00:00:00", "500", "FAIL"),
        (VIN, "r1", "01/01/2024", "900", "PASS"), (VIN, "r2", "2024-01-03T12:00:00", "900", "FAIL"), (VIN, "r3", "2024-01-04T00:00:00", "899", "ABORT"),
        (VIN, "r4", "2024-12-01T00:00:00", "0000000010", "PASS"), (VIN, "r5", "2024-12-01T00:00:00", "000000010", None),
        (VIN, "r6", "2024-12-02T00:00:00", "EXEMPT", "FAIL"), (VIN, "r7", "2052-01-01T00:00:00", "1", "PASS"), (VIN, "r8", "2024-02-30T00:00:00", "1", "PASS"),
        (VIN + "\n", "r9", "2025-01-01T00:00:00", "1", "PASS"), (None, "r9", "2025-01-01T00:00:00", "1", "PASS"), ("ı" * 17, "r9", "2025-01-01T00:00:00", "1", "PASS")]
    return spark.createDataFrame([(*r, LANDED) for r in rows], SCHEMA)


def test_rollbacks_compare_with_strictly_earlier_readings(raw):
    got = sorted(tuple(r) for r in vehicles.odometer_rollbacks(raw).collect())
    vin = VIN.upper()
    assert got == [(vin, "r3", day(3), 899, 900, day(0)), (vin, "r5", day(335), 10, 900, day(0))]


def test_repairs_find_the_next_pass(raw):
    got = {r.record_number: (r.passed_at, r.days_to_pass) for r in vehicles.repairs_after_failure(raw).collect()}
    assert got == {"r0": (day(335), 335), "r2": (day(335), 332), "r6": (None, None)}


def test_register_counts_records_once(spark, raw):
    mapping = spark.createDataFrame(
        [("1AB2C3D45", "1", "2", "", "x"), ("1AB2C3D45", "1", "2", "", "y"), ("1AB2C3D4F", "0", "", "", "")],
        "vin_pattern string, displacement_l string, cylinders string, horsepower string, fuel_type string")
    got = [tuple(r) for r in vehicles.vehicle_register(raw, mapping).collect()]
    assert got == [(VIN.upper(), 7, 3, day(0), day(336), "FAIL", "1AB2C3D45", "1", "2", "", "y")]


def test_a_vin_that_all_lines_share_is_spread(spark, monkeypatch):
    """Stretches of any length give the same result."""
    rows = [(VIN, f"r{k}", f"2024-{1 + k // 28:02d}-{1 + k % 28:02d}T00:00:00", str(100 + k * 37 % 101), "FAIL" if k % 3 else "PASS", LANDED) for k in range(300)]
    raw = spark.createDataFrame(rows, SCHEMA)
    run = lambda: [sorted(map(str, f(raw).collect())) for f in (vehicles.odometer_rollbacks, vehicles.repairs_after_failure)]
    cut = run()
    monkeypatch.setattr(vehicles, "_STRETCH", 10**18)
    assert cut == run() and len(cut[0]) > 250
