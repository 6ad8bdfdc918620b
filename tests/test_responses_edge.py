"""Parsing of decode responses on made-up bodies covering every failure shape."""

from pyspark.sql import functions as F

from vinrich.operators import responses

# Made-up response bodies for the test, shaped like the decode service's answers.
ITEMS = [
    '{"VIN": "1ab2c3d4*k", "DisplacementL": 2.5, "EngineCylinders": 0, "HorsePower": null, "FuelTypePrimary": false}',
    '{"VIN": "ZZZ99999*Q", "DisplacementL": "", "EngineCylinders": "6", "FuelTypePrimary": "Diesel"}',
    '{"VIN": null, "DisplacementL": "9.9"}',
    '{"VIN": "SHORT"}',
    '"not an object"',
    '{"VIN": "ZZZ99999*Q", "DisplacementL": "3.0", "EngineCylinders": "6", "HorsePower": "200", "FuelTypePrimary": "Diesel"}',
]
GOOD = '{"Count": 6, "Results": [' + ",".join(ITEMS) + "]}"
LOG = [
    (1, 1, 1, "p1", 200, GOOD),
    (2, 2, 1, "p2", 200, "{}"),
    (3, 3, 1, "p3", 200, '{"Results": []}'),
    (4, 4, 1, "p4", 200, "<html><body>busy</body></html>"),
    (5, 5, 1, "p5", 503, "<html>503</html>"),
    (6, 6, 1, "p6", None, None),
    (7, 6, 2, "p6", 200, '{"Results": [{"VIN": "TRUNC'),
]


def _log(spark):
    df = spark.createDataFrame(
        LOG, "request_id long, batch_id long, attempt int, payload string, http_status int, body string"
    )
    return df.withColumn("sent_at", F.lit("2024-01-01 00:00:00").cast("timestamp")).withColumn("elapsed_ms", F.lit(5))


def test_status_per_request(spark):
    got = {r.request_id: (r.status, r.error, r.n_items) for r in responses.request_status(_log(spark)).collect()}
    assert got == {
        1: ("ok", None, 6),
        2: ("ok", None, 0),
        3: ("ok", None, 0),
        4: ("failed", "parse", None),
        5: ("failed", "http", None),
        6: ("failed", "timeout", None),
        7: ("failed", "parse", None),
    }


def test_items_valid_and_normalized(spark):
    items = responses.result_items(_log(spark))
    assert sorted(r.item_pos for r in items.collect()) == [0, 1, 2, 3, 5]
    valid = responses.valid_items(items)
    assert sorted(r.item_pos for r in valid.collect()) == [0, 1, 5]
    norm = {r.item_pos: r for r in responses.normalized_items(valid).collect()}
    first = norm[0]
    assert first.vin_pattern == "1AB2C3D4K"
    assert (first.displacement_l, first.cylinders, first.horsepower, first.fuel_type) == ("2.5", "0", "", "false")
    assert norm[1].displacement_l == ""


def test_mapping_keeps_greatest_tuple_per_key(spark):
    rows = {r.vin_pattern: r for r in responses.mapping_from_log(_log(spark)).collect()}
    assert set(rows) == {"1AB2C3D4K", "ZZZ99999Q"}
    assert rows["ZZZ99999Q"].displacement_l == "3.0"


def test_items_out_of_order_give_same_mapping(spark):
    reversed_body = '{"Results": [' + ",".join(reversed(ITEMS)) + "]}"
    log = _log(spark).where("request_id = 1")
    a = sorted(responses.mapping_from_log(log).collect())
    b = sorted(responses.mapping_from_log(log.withColumn("body", F.lit(reversed_body))).collect())
    assert a == b


def test_pending_batches_take_latest_attempt(spark):
    got = {r.batch_id: (r.attempts, r.last_request_id, r.last_error) for r in responses.pending_batches(_log(spark)).collect()}
    assert got == {4: (1, 4, "parse"), 5: (1, 5, "http"), 6: (2, 7, "parse")}


def test_field_coverage_classes_sum_to_items(spark):
    rows = {r.field: r for r in responses.field_coverage(_log(spark)).collect()}
    for r in rows.values():
        assert r.n_missing + r.n_null + r.n_empty + r.n_number + r.n_text == r.n_items == 5
    assert rows["DisplacementL"].n_number == 1 and rows["DisplacementL"].n_empty == 1
    assert rows["HorsePower"].n_null == 1 and rows["FuelTypePrimary"].n_text == 3


def test_field_names_are_configurable(spark):
    # Made-up response for the test, with the horsepower field under another name.
    body = '{"Results": [{"VIN": "1ab2c3d4*k", "DisplacementL": "2", "EngineCylinders": "4", "HP": "150", "FuelTypePrimary": "Gas"}]}'
    log = _log(spark).where("request_id = 1").withColumn("body", F.lit(body))
    fields = {"displacement_l": "DisplacementL", "cylinders": "EngineCylinders", "horsepower": "HP", "fuel_type": "FuelTypePrimary"}
    assert responses.mapping_from_log(log).collect()[0].horsepower == ""
    assert responses.mapping_from_log(log, fields).collect()[0].horsepower == "150"
