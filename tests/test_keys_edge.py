"""Lookup keys, tokens, caps and payloads on small hand-built inputs."""

import math

import pytest
from pyspark.sql import functions as F

from vinrich.functions.keys import is_valid_key, lookup_token, vin_pattern
from vinrich.operators import keys as key_ops
from vinrich.operators import ordering
from vinrich.operators.ordering import first_n_ranked, global_row_number

# Made-up VINs for the test, including malformed ones.
EDGE = [
    ("WZE007702KA000002", "WZE00770K", "WZE00770*K,2024"),
    ("WZE007709KB999999", "WZE00770K", "WZE00770*K,2024"),
    ("wze007601ka000001", "WZE00760K", "WZE00760*K,2024"),
    ("1ZA007803A", "1ZA00780A", "1ZA00780*A,2024"),
    (" JZD010200JA000000", " JZD01020", " JZD0102*0,2024"),
    ("1ZA007803", "1ZA00780", None),
    ("1ZA0033", "1ZA0033", None),
    ("", "", None),
    (None, None, None),
]


def test_key_and_token_edge_cases(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in EDGE], "vin string")
    rows = df.select(
        "vin",
        vin_pattern("vin").alias("k"),
        F.when(is_valid_key(vin_pattern("vin")), lookup_token(vin_pattern("vin"))).alias("t"),
    ).collect()
    got = {(r.vin, r.k, r.t) for r in rows}
    assert got == set(EDGE)


def test_distinct_patterns_equal_patterns_of_distinct_vins(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in EDGE] * 3, "vin string")
    direct = {r.vin_pattern for r in key_ops.distinct_patterns(df).collect()}
    via_vins = {r.k for r in key_ops.distinct_vins(df).select(vin_pattern("vin").alias("k")).collect()}
    assert direct == via_vins
    assert None in direct and "" in direct


def _keys(spark, n, parts=3):
    # Made-up keys for the test.
    return spark.createDataFrame([(f"K{i:07d}X",) for i in range(n)], "vin_pattern string").repartition(parts)


@pytest.mark.parametrize("n", [0, 1, 50, 51, 237])
def test_single_bucket_batches(spark, n):
    out = key_ops.batch_payloads(_keys(spark, n)).orderBy("batch_id").collect()
    assert len(out) == math.ceil(n / 50)
    tokens = [t for r in out for t in r.payload.split(";")]
    assert tokens == sorted(f"K{i:07d}*X,2024" for i in range(n))
    assert all(r.n_keys == 50 for r in out[:-1])
    assert [r.batch_id for r in out] == list(range(len(out)))


def test_bucketed_batches_laws(spark):
    n, buckets = 1234, 7
    out = key_ops.batch_payloads(_keys(spark, n), 50, buckets).collect()
    tokens = [t for r in out for t in r.payload.split(";")]
    assert len(tokens) == len(set(tokens)) == n
    assert all(1 <= r.n_keys <= 50 for r in out)
    short = [r.batch_id % buckets for r in out if r.n_keys < 50]
    assert len(short) == len(set(short)) <= buckets
    assert len({r.batch_id for r in out}) == len(out)


def test_cap_is_independent_of_partitioning(spark):
    a = key_ops.cap_patterns(_keys(spark, 500, 1), 40).collect()
    b = key_ops.cap_patterns(_keys(spark, 500, 9), 40).collect()
    assert sorted(a) == sorted(b) and len(a) == 40
    assert sorted(r.rank for r in a) == list(range(1, 41))


def test_uncapped_rank_covers_every_key(spark):
    out = key_ops.cap_patterns(_keys(spark, 300, 5), None).collect()
    assert sorted(r.rank for r in out) == list(range(1, 301))


def test_global_row_number_matches_sorted_order(spark):
    df = spark.createDataFrame([(i * 7919 % 1000, f"v{i}") for i in range(1000)], "k int, v string").repartition(6)
    ranked = global_row_number(df, [F.col("k"), F.col("v")], "pos", partitions=5).collect()
    expected = sorted((r.k, r.v) for r in ranked)
    assert [(r.k, r.v) for r in sorted(ranked, key=lambda r: r.pos)] == expected


def test_model_year_code_cycle(spark):
    from vinrich.operators.profiling import model_year_mismatches

    rows = [
        ("1", "5HU9W1FK3B2708236", "2011"),  # B stands for 1981, 2011, 2041: agrees
        ("2", "5HU9W1FK3B2708236", "2041"),
        ("3", "5HU9W1FK3B2708236", "2012"),  # disagrees, nearest B year 2011
        ("4", "5hu9w1fk3b2708236", "2013"),  # lower case code still read
        ("5", "5HU9W1FK370000000", "2007"),  # 7 stands for 2007
        ("6", "5HU9W1FK3I0000000", "2010"),  # I is never a year code
        ("7", "5HU9W1FK3B2708236", ""),  # no model year
        ("8", "SHORT", "2011"),
        ("9", None, "2011"),
    ]
    df = spark.createDataFrame(rows, "record_number string, vin string, model_year string")
    got = {r.record_number: (r.year_code, r.vin_year) for r in model_year_mismatches(df).collect()}
    assert got == {"3": ("B", 2011), "4": ("B", 2011)}


def test_key_uses_simple_case_mapping(spark):
    # Made-up VINs with letters whose full upper case has two characters.
    rows = [("ßbcdefgh1j",), ("ﬁbcdefgh1j",), ("ᾀbcdefgh1j",), ("ıbcdefgh1ο",)]
    got = [r.k for r in spark.createDataFrame(rows, "vin string").select(vin_pattern("vin").alias("k")).collect()]
    assert got == ["ßBCDEFGHJ", "ﬁBCDEFGHJ", "ᾈBCDEFGHJ", "IBCDEFGHΟ"]
    assert all(len(k) == 9 for k in got)


def test_first_rows_are_the_same_either_way(spark, monkeypatch):
    df = spark.createDataFrame([((k * 37) % 101, str(k)) for k in range(101)], "k int, v string").repartition(7)
    order = [F.col("k").desc()]
    few = first_n_ranked(df, order, 5)
    monkeypatch.setattr(ordering, "TOP_ROWS", 4)
    many = first_n_ranked(df, order, 5)
    assert few.schema["rank"].dataType == many.schema["rank"].dataType
    assert [(r.k, r.rank) for r in few.orderBy("rank").collect()] == [(r.k, r.rank) for r in many.orderBy("rank").collect()] == [(100 - i, i + 1) for i in range(5)]
    assert first_n_ranked(df, order, None).count() == 101
