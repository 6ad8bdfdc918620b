"""Landed CSV reading, Parquet sinks, the mapping store, loaders and the footprint report."""

import os

import pytest
from pyspark.sql import functions as F

from vinrich.operators.cleaning import columns_to_drop, drop_columns
from vinrich.plans import flows
from vinrich.sources.loading import load_by_stage, load_with_fallback
from vinrich.sources.mapping_store import MappingStore
from vinrich.sources.sinks import OverwriteOwnInputError, write_compacted, write_files
from vinrich.sources.storage import footprint

# Made-up CSV lines for the test: quoted commas, empty and missing values, extra fields, spaces.
CSV = 'id,a,b\n007,"x,y",1\n2,,""\n3\n4,a,b,c\n5, pad ,"q""r"\n\n'


def _csv(tmp_path, text=CSV, name="f1.csv"):
    folder = tmp_path / "landing"
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text)
    return str(folder)


def test_convert_matches_columns_by_name(spark, tmp_path):
    # Made-up files: reordered, spelled otherwise, lacking a column, without lines, and one with a repeated column.
    files = {
        "a.csv": "record_number,vin,nyma,zip_code\n001,V1,n,09001\n001,V1,n,09001\n",
        "b [x]%20.csv": "zip_code,nyma,vin,record_number\n00002,n,\" V,2\",2\n",
        "c.csv": "\ufeffRECORD NUMBER,VIN,NYMA\n3,V3,n\n",
        "d.csv": "record_number,vin,nyma,zip_code\n",
        "e.csv": "vin,Record-Number,zip_code,ZIP CODE\nV5,5,,7\n"}
    for name, text in files.items():
        folder = _csv(tmp_path, text, name)
    out = str(tmp_path / "cleaned")
    for _ in range(2):
        conv = flows.convert_mixed_headers(spark, folder, out)
    assert conv.table.columns == ["source_file", "record_number", "vin", "zip_code"]
    assert sorted(tuple(r) for r in conv.table.collect()) == [
        ("a.csv", "001", "V1", "09001"), ("a.csv", "001", "V1", "09001"), ("b [x]%20.csv", "2", " V,2", "00002"),
        ("c.csv", "3", "V3", None), ("e.csv", "5", "V5", "7")]
    assert {r.source_file: r.missing for r in conv.missing.collect()} == {"c.csv": ["zip_code"]}
    fixed = flows.convert_mixed_headers(spark, folder, out, ["vin", "odometer"])
    assert fixed.table.columns == ["source_file", "vin", "odometer"]
    assert fixed.missing.count() == 5 and fixed.table.where("odometer is not null").count() == 0


def test_drop_list_ignores_case_and_spelling(spark):
    cols = ["VIN", "DMV Facility Number", "nyma", "WHEEL REMOVED 1", "wheel_removed_5", "inspection_test_type", "On-Board Diagnostic Check Result"]
    assert columns_to_drop(cols) == ["DMV Facility Number", "nyma", "WHEEL REMOVED 1", "inspection_test_type", "On-Board Diagnostic Check Result"]
    df = spark.createDataFrame([tuple("x" * len(cols))], ", ".join(f"`{c}` string" for c in cols))
    assert drop_columns(df).columns == ["VIN", "wheel_removed_5"]


def test_convert_writes_at_most_ten_files_and_reports_size(spark, tmp_path):
    text = "vin,nyma,zip\n" + "".join(f"V{i:016d},n,{i:05d}\n" for i in range(500))
    folder = _csv(tmp_path, text)
    for i in range(14):
        (tmp_path / "landing" / f"more{i}.csv").write_text(text)
    out = str(tmp_path / "cleaned")
    conv = flows.convert_csv_to_parquet(spark, folder, out)
    assert conv.table.columns == ["vin", "zip"] and conv.table.count() == 7500
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert 1 <= len(files) <= 10
    size = conv.footprint.collect()[0]
    assert size.n_files == len(files)
    assert size.total_bytes == sum(os.path.getsize(os.path.join(out, f)) for f in files)


def test_sinks_refuse_to_overwrite_their_input(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).write.parquet(path)
    with pytest.raises(OverwriteOwnInputError):
        write_compacted(spark.read.parquet(path), path)
    assert spark.read.parquet(path).count() == 10


def test_single_file_export_and_empty_input(spark, tmp_path):
    out = str(tmp_path / "one")
    write_files(spark.range(1000).repartition(7), out)
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 1
    empty = str(tmp_path / "empty")
    write_files(spark.range(0), empty)
    assert spark.read.parquet(empty).count() == 0


def test_compacting_merges_files_and_leaves_rows_together(spark, tmp_path):
    out = str(tmp_path / "compacted")
    write_compacted(spark.range(0, 1000, 1, 20).withColumn("part", F.spark_partition_id()), out, 3)
    rows = spark.read.parquet(out).select("id", "part", F.col("_metadata.file_name").alias("file"))
    assert sorted(r.id for r in rows.collect()) == list(range(1000))
    assert 1 <= rows.select("file").distinct().count() <= 3
    assert rows.select("part", "file").distinct().count() == 20
    workspace = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert not [f for f in os.listdir(workspace) if f.startswith("to-merge")]


def test_compacting_an_empty_table_keeps_its_columns(spark, tmp_path):
    write_compacted(spark.range(0), str(tmp_path / "empty"))
    assert spark.read.parquet(str(tmp_path / "empty")).columns == ["id"]


def test_footprint_counts_empty_files_and_any_depth(spark, tmp_path):
    (tmp_path / "d" / "_staged" / "x").mkdir(parents=True)
    (tmp_path / "d" / "_staged" / "x" / "a.bin").write_bytes(b"123")
    (tmp_path / "d" / "empty.bin").write_bytes(b"")
    (tmp_path / "d" / "_SUCCESS").write_bytes(b"1")
    assert tuple(footprint(spark, str(tmp_path / "d")).collect()[0])[:2] == (2, 3)


def test_footprint_of_missing_path_and_single_file(spark, tmp_path):
    assert tuple(footprint(spark, str(tmp_path / "nope")).collect()[0]) == (0, 0, 0.0)
    f = tmp_path / "x.bin"
    f.write_bytes(b"12345")
    assert tuple(footprint(spark, str(f)).collect()[0])[:2] == (1, 5)


def test_mapping_store_versions(spark, tmp_path):
    store = MappingStore(spark, str(tmp_path / "store"))
    assert store.current() is None
    schema = "vin_pattern string, displacement_l string, cylinders string, horsepower string, fuel_type string"
    store.write(spark.createDataFrame([("A", "1", "2", "3", "4")], schema))
    store.write(spark.createDataFrame([("B", "1", "2", "3", "4")], schema))
    (tmp_path / "store" / "version=000009").mkdir()
    assert store.versions() == [1, 2]
    assert [r.vin_pattern for r in store.current().collect()] == ["B"]
    assert [r.vin_pattern for r in store.current(max_version=1).collect()] == ["A"]


def test_loaders_fall_back_and_honour_stage(spark, tmp_path):
    text = "record_number,vin\n" + "".join(f"{i:012d},V{i}\n" for i in range(2000))
    folder = _csv(tmp_path, text)
    cleaned = str(tmp_path / "cleaned")
    sampled = load_with_fallback(spark, folder, cleaned, key="record_number")
    assert 0 < sampled.count() < 100
    with pytest.raises(FileNotFoundError):
        load_by_stage(spark, "cleaned", folder, cleaned)
    flows.convert_csv_to_parquet(spark, folder, cleaned)
    assert load_with_fallback(spark, folder, cleaned).count() == 2000
    auto = load_by_stage(spark, "auto", folder, cleaned, str(tmp_path / "export"))
    assert auto.select("stage").distinct().collect()[0].stage == "cleaned"
    raw = load_by_stage(spark, "raw_sample", folder, cleaned, key="record_number")
    assert raw.where(F.col("stage") == "raw_sample").count() == sampled.count()
