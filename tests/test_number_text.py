"""Numbers in responses keep their characters, and old mappings don't label new rows."""

from pyspark.sql import functions as F

from vinrich.operators.responses import result_items
from vinrich.plans.flows import sample_map_label
from vinrich.workspace import new_folder


def test_numbers_keep_their_text(spark):
    # A made-up response body; the quoted text holds digits and an escaped quote.
    body = r'{"Count": 1, "Results": [{"VIN": "A \"7\" 1.0", "DisplacementL": 3.0, "EngineCylinders": 2.50, "HorsePower": 1e3, "FuelTypePrimary": false}]}'
    log = spark.createDataFrame([(1, 1, body), (2, 1, "<p>3.0</p>"), (3, 1, None)], "request_id long, batch_id long, body string")
    rows = [tuple(r)[3:] for r in result_items(log).collect()]
    assert rows == [('A "7" 1.0', "3.0", "2.50", "1e3", "false")]


class Silent:
    """A service that answers nothing."""

    def respond(self, batches, run_id):
        return batches.select(
            F.col("batch_id").alias("request_id"), "batch_id", "attempt", "payload", F.current_timestamp().alias("sent_at"),
            F.lit(503).alias("http_status"), F.lit(None).cast("string").alias("body"), F.lit(1).alias("elapsed_ms"))


def test_no_answer_gives_no_labels(spark):
    path = new_folder(spark, "old-mapping")
    spark.createDataFrame([("ABCDEFGHJ", "1", "2", "3", "4")], "vin_pattern string, displacement_l string, cylinders string, horsepower string, fuel_type string").write.parquet(path)
    rows = spark.createDataFrame([("1", "ABCDEFGHXJ1234567")], "record_number string, vin string")
    labeled = sample_map_label(rows, Silent(), path, fraction=1.0).collect()
    assert [r.cylinders for r in labeled] == [None]
