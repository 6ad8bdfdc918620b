"""Physical plans keep the properties that matter at scale."""

import re

from vinrich.plans import label_queries, profile_queries, response_queries, sizing_queries


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_matched_rows_broadcast_mapping_and_prune_columns(spark, sf001, capsys):
    plan = plan_of(label_queries.filter_matched(spark, sf001), capsys)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert "SortMergeJoin" not in plan
    fact_schema = re.search(r"inspection_raw.parquet\]\s*\n.*?ReadSchema: struct<([^>]*)>", plan, re.S).group(1)
    assert len(fact_schema.split(",")) == 10
    assert "PushedFilters: [IsNotNull(cylinders), IsNotNull(vin_pattern)]" in plan


def test_counts_aggregate_per_key_before_joining(spark, sf001, capsys):
    plan = plan_of(label_queries.match_count(spark, sf001), capsys)
    tree = plan.split("\n\n")[0].splitlines()
    join = next(i for i, line in enumerate(tree) if "BroadcastHashJoin" in line)
    assert "HashAggregate" in tree[join + 1]
    assert "ReadSchema: struct<vin:string>" in plan


def test_response_parsing_stays_in_the_jvm(spark, sf001, capsys):
    plan = plan_of(response_queries.log_mapping(spark, sf001), capsys)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_no_cartesian_or_nested_loop_joins(spark, sf001, capsys):
    for fn in (profile_queries.top_patterns, profile_queries.vin_quality_report, sizing_queries.heavy_hitter_patterns,
               label_queries.blank_attribute_rates, profile_queries.catalog_drift):
        plan = plan_of(fn(spark, sf001), capsys)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_sample_filter_sits_on_the_scan(spark, sf001, capsys):
    plan = plan_of(label_queries.sample_rows(spark, sf001), capsys)
    assert "Exchange" not in plan


def test_dedupe_reduces_copies_before_the_shuffle(spark, capsys):
    import datetime as dt

    from vinrich.operators.landing import dedupe_records, resent_files

    # Made-up inspection lines for the test: record 000000000001 holds a third of all lines.
    t0 = dt.datetime(2024, 1, 1)
    rows = [("000000000001", f"V{i % 5}", f"f{i % 40:02d}.csv", t0 + dt.timedelta(days=i % 40)) for i in range(600)]
    rows += [(f"{i:012d}", "W", f"f{i % 40:02d}.csv", t0 + dt.timedelta(days=i % 40)) for i in range(2, 1202)]
    df = spark.createDataFrame(rows, "record_number string, vin string, source_file string, landed_at timestamp").repartition(12)
    out = dedupe_records(df, ["record_number", "vin", "source_file", "landed_at"])
    got = {r.record_number: r for r in out.collect()}
    assert len(got) == 1201
    hot = got["000000000001"]
    assert (hot.source_file, hot.landed_at, hot.vin) == ("f00.csv", t0, "V0")
    plan = plan_of(out, capsys)
    assert "partial_min" in plan
    files = {r.source_file for r in resent_files(df).collect()}
    assert files == set()


def test_resent_files_name_the_first_holder(spark):
    import datetime as dt

    from vinrich.operators.landing import resent_files

    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    # Made-up landing lines for the test: b.csv and d.csv only repeat earlier records.
    rows = [("r1", "a.csv", day[0]), ("r2", "a.csv", day[0]), ("r2", "a.csv", day[0]),
            ("r1", "b.csv", day[1]), ("r2", "b.csv", day[1]),
            ("r2", "c.csv", day[1]), ("r3", "c.csv", day[1]),
            ("r2", "d.csv", day[2]), ("r3", "d.csv", day[2])]
    df = spark.createDataFrame(rows, "record_number string, source_file string, landed_at timestamp")
    got = {r.source_file: (r.n_lines, r.earlier_file) for r in resent_files(df).collect()}
    assert got == {"b.csv": (2, "a.csv"), "d.csv": (2, "a.csv")}
