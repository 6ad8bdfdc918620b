"""Lookup runs that stopped, and exports brought up to date, with a stop at every step. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from vinrich.operators.labeling import label, matched
from vinrich.operators.lookup import LOG_SCHEMA, CatalogDecoder
from vinrich.operators.lookup_runs import run_report
from vinrich.plans import flow_queries, flows, run_queries
from vinrich.sources.mapping_store import MappingStore
from vinrich.sources.versioned import VersionedTable
from vinrich.workspace import new_folder

CASES = [
    (run_queries.lookup_run_report, run_queries.LOOKUP_RUN_REPORT_SQL),
    (flow_queries.resume_lookup_run, flow_queries.RESUME_LOOKUP_RUN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), duck(folder), sql)


CATALOG = "vin_pattern string, displacement_l string, engine_cylinders string, horse_power string, fuel_type_primary string"
MAPPING = "vin_pattern string, displacement_l string, cylinders string, horsepower string, fuel_type string"


class Service:
    """Knows some keys, notes what it is sent, and breaks off after ``left`` calls."""

    save_every = 1

    def __init__(self, spark, rows, left=10**9):
        self.catalog, self.left, self.sent = CatalogDecoder(spark.createDataFrame(rows, CATALOG)), left, []

    def respond(self, batches, run_id):
        payloads = [r.payload for r in batches.collect()]
        if payloads and self.left == 0:
            raise ConnectionError("stopped")
        self.left -= bool(payloads)
        self.sent += payloads
        return self.catalog.respond(batches, run_id)


def token(key):
    return f"{key[:8]}*{key[8]},2024"


A, B, C, D = "AAAAAAAA1", "BBBBBBBB2", "CCCCCCCC3", "DDDDDDDD4"
KNOWN = [(A, "1", "2", "3", "old"), (A, "1", "2", "3", None), (B, "2", None, "", "gas"), (C, "3", "3", "3", "gas")]


@pytest.fixture
def planned(spark):
    batches = spark.createDataFrame(
        [(1, 10, token(A)), (2, 10, f"{token(B)};{token(D)};short"), (3, 20, f"{token(A)};{token(A)}"), (4, 20, token(C)), (5, 30, "")],
        "batch_id long, run_id long, payload string")
    answer = '{"Results": [{"VIN": "aaaaaaaa*1", "DisplacementL": 9.0}, {"VIN": "x"}, {"VIN": null}, 7]}'
    sent = [(1, 1, 503, None), (1, 2, 200, answer), (3, 1, 200, answer[:30]), (99, 1, 200, answer)]
    log = spark.createDataFrame([(k, b, n, "", None, status, body, 1) for k, (b, n, status, body) in enumerate(sent)], LOG_SCHEMA)
    return batches, log


def test_runs_report_their_progress(planned):
    got = {r.run_id: (r.n_batches, r.n_sent, r.n_ok, r.n_requests, r.n_keys, r.n_keys_answered, r.finished) for r in run_report(*planned).collect()}
    assert got == {10: (2, 1, 1, 2, 3, 1, False), 20: (2, 1, 0, 1, 2, 0, False), 30: (1, 0, 0, 0, 0, 0, False)}


def test_stopped_runs_are_finished_without_asking_twice(spark, planned):
    base = new_folder(spark, "runs")
    mappings, service = VersionedTable(spark, f"{base}/mappings"), Service(spark, KNOWN, left=2)
    resume = lambda: flows.resume_lookup_runs(*planned, service, f"{base}/log", mappings, "once")
    with pytest.raises(ConnectionError):
        resume()
    assert mappings.versions() == [] and len(service.sent) == 2
    service.left = 10
    got = {tuple(r) for r in resume().collect()}
    assert sorted(service.sent) == sorted(r.payload for r in planned[0].where("batch_id != 1").collect())
    assert got == {(10, A, "9.0", "", "", ""), (10, B, "2", "", "", "gas"), (20, A, "1", "2", "3", "old"), (20, C, "3", "3", "3", "gas")}


def lines(spark, *vins):
    return spark.createDataFrame([(str(k), v, "n") for k, v in enumerate(vins)], "record_number string, vin string, nyma string")


def vin(key):
    return f"{key[:8]}x{key[8]}0000000"


@pytest.mark.parametrize("stop", ["lookup", "mapping", None])
def test_new_lines_and_new_answers_reach_the_export_once(spark, monkeypatch, stop):
    base = new_folder(spark, "incremental")
    store = MappingStore(spark, f"{base}/mapping")
    store.write(spark.createDataFrame([(A, "7", "7", "7", "kept")], MAPPING))
    service = Service(spark, KNOWN, left=0 if stop == "lookup" else 10)
    run = lambda rows, name: flows.incremental_enrich(rows, base, store, service, name)
    if stop is None:
        assert {(r.vin, r.origin) for r in run(lines(spark, vin(A), vin(D), None), "1").collect()} == {(vin(A), "new")}
        service.catalog = CatalogDecoder(spark.createDataFrame([*KNOWN, (D, "4", "4", "4", "late")], CATALOG))
    second = lines(spark, vin(A), vin(B), vin(B), "short")
    write = store.write
    if stop == "mapping":
        monkeypatch.setattr(store, "write", None)
    if stop:
        with pytest.raises((ConnectionError, TypeError)):
            run(second, "2")
        service.left = 10
        monkeypatch.setattr(store, "write", write)
    got = sorted((r.vin, r.fuel_type, r.origin) for r in run(second, "2").collect())
    new = [(vin(A), "kept", "new"), (vin(B), "gas", "new"), (vin(B), "gas", "new")]
    assert got == sorted(new + ([] if stop else [(vin(A), "kept", "kept"), (vin(D), "late", "backfilled")]))
    assert {r.vin_pattern for r in store.current().collect()} == {A, B} | (set() if stop else {D})
    assert sum(token(B) in p for p in service.sent) == 1
    assert "nyma" not in run(second, "2").columns and run(second, "2").count() == len(got)


@pytest.mark.parametrize("stop", ["lookup", "export", None])
def test_refresh_keeps_the_old_tables_until_the_new_ones_are_complete(spark, monkeypatch, stop):
    base = new_folder(spark, "refresh")
    store, export = MappingStore(spark, f"{base}/mapping"), VersionedTable(spark, f"{base}/export")
    old = store.write(spark.createDataFrame([(A, "1", "2", "3", "old"), (B, "2", "5", "", "gas"), (D, "4", "4", "4", "own")], MAPPING))
    export.write(matched(label(lines(spark, vin(A), vin(B), vin(B), vin(D)), old)))
    service = Service(spark, KNOWN, left=0 if stop == "lookup" else 10)
    refresh = lambda name="1": flows.refresh_labeled_export(store, export, service, f"{base}/log", name)
    write = export.write
    if stop:
        if stop == "export":
            monkeypatch.setattr(export, "write", None)
        with pytest.raises((ConnectionError, TypeError)):
            refresh()
        assert export.versions() == [1] and export.current().count() == 4
        service.left = 10
        monkeypatch.setattr(export, "write", write)
    got = sorted((r.vin, r.cylinders, r.changed) for r in refresh().collect())
    assert got == [(vin(A), "2", False), (vin(B), "", True), (vin(B), "", True), (vin(D), "4", False)]
    assert len(service.sent) == 1
    assert refresh("2").where("changed").count() == 0
    assert refresh("3").columns == ["vin_pattern", "record_number", "vin", "nyma", *MAPPING.replace(" string", "").split(", ")[1:], "changed"]
    assert export.current().where(F.col("cylinders") == "").count() == 2
