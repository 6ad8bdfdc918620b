"""Previews take real rows, never top up matched rows, and fall back only when none match."""

from vinrich.operators.labeling import label, match_count
from vinrich.operators.profiling import dataset_profile, preview, preview_matched

SCHEMA = "vin_pattern string, displacement_l string, cylinders string, horsepower string, fuel_type string"


def _facts(spark):
    # Made-up inspection lines for the test.
    rows = [(f"{i:012d}", v) for i, v in enumerate(["AAAAAAAA1B", "aaaaaaaa2b", "CCCCCCCC3D", None, "", "SHORT"] * 3)]
    return spark.createDataFrame(rows, "record_number string, vin string")


def test_preview_rows_are_input_rows(spark):
    facts = _facts(spark)
    rows = preview(facts, 4).collect()
    assert len(rows) == 4 and set(rows) <= set(facts.collect())
    ordered = preview(facts, 3, "record_number").collect()
    assert [r.record_number for r in ordered] == ["000000000000", "000000000001", "000000000002"]


def test_preview_matched_never_tops_up(spark):
    mapping = spark.createDataFrame([("AAAAAAAAB", "1.0", "", "90", "Gas")], SCHEMA)
    labeled = label(_facts(spark), mapping)
    rows = preview_matched(labeled, 10).collect()
    assert len(rows) == 6 and all(r.cylinders == "" for r in rows)


def test_preview_matched_falls_back_when_nothing_matches(spark):
    mapping = spark.createDataFrame([("ZZZZZZZZZ", "1.0", "4", "90", "Gas")], SCHEMA)
    rows = preview_matched(label(_facts(spark), mapping), 10).collect()
    assert len(rows) == 10 and all(r.cylinders is None for r in rows)


def test_match_count_counts_fan_out(spark):
    mapping = spark.createDataFrame([("AAAAAAAAB", "1", "4", "9", "G"), ("AAAAAAAAB", "2", "4", "9", "G")], SCHEMA)
    facts = _facts(spark)
    r = match_count(facts, mapping).collect()[0]
    labeled = label(facts, mapping)
    assert (r.n_rows, r.n_matched) == (labeled.count(), labeled.where("cylinders is not null").count()) == (24, 12)


def test_relabel_replaces_attributes(spark):
    mapping = spark.createDataFrame([("AAAAAAAAB", "1", "4", "9", "G")], SCHEMA)
    once = label(_facts(spark), mapping)
    twice = label(once, mapping)
    assert twice.columns == once.columns
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))


def test_profile_sorts_names_by_code_point(spark):
    df = spark.createDataFrame([(1, 2, 3)], "b int, A int, a int")
    r = dataset_profile(df).collect()[0]
    assert (r.n_rows, r.n_columns, r.column_names) == (1, 3, ["A", "a", "b"])


def test_label_without_broadcast_keeps_rows(spark):
    hot = [(f"{i:012d}", "HOTKEY00X1" if i % 3 else None) for i in range(300)]
    cold = [(f"c{i:011d}", f"C{i:07d}0X1") for i in range(60)]
    facts = spark.createDataFrame(hot + cold + [("dup", "C00000010X1")], "record_number string, vin string")
    rows = [("HOTKEY00X", "1", "4", "9", "G")] + [(f"C{i:07d}X", "2", "", "9", "D") for i in range(0, 60, 2)]
    rows.append(("C0000000X", "3", "6", "9", "D"))
    mapping = spark.createDataFrame(rows, SCHEMA)
    plain = sorted(map(repr, label(facts, mapping).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(repr, label(facts, mapping).collect())) == plain
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plain) == 362


def test_labeling_runs_no_job_before_the_join(spark):
    mapping = spark.createDataFrame([("AAAAAAAAB", "1", "4", "9", "G")], SCHEMA)
    spark.sparkContext.setJobGroup("label-plan", "jobs started while the plan is built")
    try:
        label(_facts(spark), mapping)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("label-plan")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_label_keeps_columns_with_dots_and_spaces(spark):
    # Made-up landed columns for the test, named as a raw header might name them.
    df = spark.createDataFrame([("AAAAAAAA1B", "x", "y")], "vin string, `Odometer.Reading` string, `Zip Code` string")
    mapping = spark.createDataFrame([("AAAAAAAAB", "1", "4", "9", "G")] * 3, SCHEMA)
    out = label(df, mapping)
    assert out.columns[:4] == ["vin_pattern", "vin", "Odometer.Reading", "Zip Code"]
    assert out.count() == 3
