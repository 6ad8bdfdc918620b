"""Lookup runs through the executor-side HTTP decoder with an in-process stub transport."""

import hashlib
import json
import os
import tempfile

from pyspark.sql import functions as F

from vinrich.operators import keys as key_ops
from vinrich.operators.lookup import CatalogDecoder, HttpDecoder, run_lookup
from vinrich.operators.responses import mapping_from_log, request_status
from vinrich.plans.flows import build_mapping
from vinrich.workspace import new_folder

# Made-up catalog of the stand-in service: key -> attributes (None is sent as JSON null).
CATALOG = {
    "1AB2C3D4K": ("2.0", "4", "150", "Gasoline"),
    "5HU00001A": ("", None, "90", "Electric"),
    "5HU00002B": ("3.5", "6", None, "Diesel"),
}
FIELDS = ("DisplacementL", "EngineCylinders", "HorsePower", "FuelTypePrimary")


def make_transport(fail_digits: str = "", flaky_dir: str | None = None):
    """Stub of the decode service; fails for payloads whose md5 starts with ``fail_digits``.

    With ``flaky_dir`` every payload fails once (timeout) and succeeds when sent again.
    """
    catalog, fields = dict(CATALOG), FIELDS

    def transport(payload):
        digest = hashlib.md5(payload.encode()).hexdigest()
        if flaky_dir is not None:
            marker = os.path.join(flaky_dir, digest)
            if not os.path.exists(marker):
                open(marker, "w").close()
                raise TimeoutError("made-up timeout")
        if digest[0] in fail_digits:
            return 200, "<html>overloaded</html>"
        results = []
        for token in payload.split(";"):
            echo = token.split(",")[0]
            key = (echo[:8] + echo[9:10]).upper()
            if key in catalog:
                results.append({"VIN": echo, **dict(zip(fields, catalog[key]))})
        return 200, json.dumps({"Count": len(results), "Results": results})

    return transport


def _facts(spark):
    # Made-up VINs for the test: known, lower-case, unknown, null and short ones.
    vins = ["1AB2C3D4XK0000001", "1ab2c3d4yk0000002", "5HU000019A1111111", "5HU000029B2222222", "9ZZ000009Z0000000", None, "SHORT"]
    return spark.createDataFrame([(v,) for v in vins], "vin string")


def test_http_decoder_with_stub_builds_mapping(spark):
    decoder = HttpDecoder(transport=make_transport(), concurrency=2)
    run = build_mapping(_facts(spark), decoder, new_folder(spark, "m"), size=2, buckets=1)
    got = {r.vin_pattern: (r.displacement_l, r.cylinders, r.horsepower, r.fuel_type) for r in run.mapping.collect()}
    expected = {k: tuple("" if x is None else x for x in v) for k, v in CATALOG.items()}
    assert got == expected
    statuses = run.status.collect()
    assert len(statuses) == 2 and all(s.status == "ok" for s in statuses)
    sent = [t for r in run.log.collect() for t in r.payload.split(";")]
    assert sorted(sent) == sorted(set(sent)) and len(sent) == 4


def test_default_buckets_send_each_key_once(spark):
    run = build_mapping(_facts(spark), HttpDecoder(transport=make_transport()), new_folder(spark, "m"), size=2)
    sent = [t for r in run.log.collect() for t in r.payload.split(";")]
    assert sorted(sent) == sorted(set(sent)) and len(sent) == 4
    assert all(len(r.payload.split(";")) <= 2 for r in run.log.collect())
    assert run.mapping.count() == len(CATALOG)


def test_failed_batches_are_skipped_and_others_kept(spark):
    keys = key_ops.valid_patterns(_facts(spark))
    batches = key_ops.batch_payloads(keys, 1)
    payloads = [r.payload for r in batches.collect()]
    bad = {p for p in payloads if hashlib.md5(p.encode()).hexdigest()[0] in "01234567"}
    log = run_lookup(batches, HttpDecoder(transport=make_transport("01234567")), new_folder(spark, "log"))
    status = {r.batch_id: r.status for r in request_status(log).collect()}
    assert sum(s == "failed" for s in status.values()) == len(bad)
    mapping = {r.vin_pattern for r in mapping_from_log(log).collect()}
    good_keys = {(p[:8] + p[9]) for p in payloads if p not in bad} & set(CATALOG)
    assert mapping == good_keys


def test_retries_resend_only_failed_batches(spark):
    flaky = tempfile.mkdtemp(prefix="flaky-")
    batches = key_ops.batch_payloads(key_ops.valid_patterns(_facts(spark)), 2)
    log = run_lookup(batches, HttpDecoder(transport=make_transport(flaky_dir=flaky)), new_folder(spark, "log"), max_attempts=3)
    rows = log.collect()
    assert {r.attempt for r in rows} == {1, 2}
    assert all(r.http_status is None for r in rows if r.attempt == 1)
    assert all(r.http_status == 200 for r in rows if r.attempt == 2)


def test_runs_in_one_folder_stay_apart_and_a_stopped_run_goes_on(spark):
    batches = key_ops.batch_payloads(key_ops.valid_patterns(_facts(spark)), 1)
    folder, decoder = new_folder(spark, "log"), HttpDecoder(transport=make_transport(), save_every=2)
    assert run_lookup(batches, decoder, folder).count() == 4
    # The made-up stopped run had sent two of its four requests.
    run_lookup(batches.where("batch_id < 2"), decoder, folder, run_id="nightly")
    log = run_lookup(batches, decoder, folder, run_id="nightly").collect()
    assert sorted(r.batch_id for r in log) == [0, 1, 2, 3]
    assert spark.read.parquet(folder).count() == 8


def test_no_answer_leaves_old_mapping(spark, tmp_path):
    old = spark.createDataFrame([("OLDKEY00A", "1", "2", "3", "4")], "vin_pattern string, displacement_l string, cylinders string, horsepower string, fuel_type string")
    path = str(tmp_path / "mapping")
    old.write.parquet(path)
    unknown = spark.createDataFrame([("9ZZ000009Z0000000",)], "vin string")
    run = build_mapping(unknown, HttpDecoder(transport=make_transport()), path)
    assert run.mapping is None
    assert [r.vin_pattern for r in spark.read.parquet(path).collect()] == ["OLDKEY00A"]


def test_catalog_decoder_matches_http_stub(spark):
    rows = [(k, *v) for k, v in CATALOG.items()]
    catalog = spark.createDataFrame(rows, "vin_pattern string, displacement_l string, engine_cylinders string, horse_power string, fuel_type_primary string")
    a = build_mapping(_facts(spark), CatalogDecoder(catalog), new_folder(spark, "a")).mapping
    b = build_mapping(_facts(spark), HttpDecoder(transport=make_transport()), new_folder(spark, "b")).mapping
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.where(F.col("cylinders").isNull()).count() == 0


def test_default_transport_records_unreachable_service(spark):
    # Port 9 on the loopback has no listener: every request is refused at once.
    decoder = HttpDecoder(url="http://127.0.0.1:9/decode", timeout=2)
    run = build_mapping(_facts(spark), decoder, new_folder(spark, "m"), buckets=1)
    assert run.mapping is None
    status = run.status.collect()
    assert status and all(r.status == "failed" and r.error == "http" for r in status)
    assert all(r.http_status == 599 and "URLError" in r.body for r in run.log.collect())
