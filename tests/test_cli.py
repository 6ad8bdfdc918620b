"""The command line runs reports and flows on the session already open."""

from vinrich.__main__ import main, reports


def test_reports_cover_the_read_only_queries():
    names = reports()
    for expected in ("top_patterns", "match_count", "lookup_failure_report", "catalog_drift", "resent_files"):
        assert expected in names


def test_report_and_export_commands(spark, sf001, tmp_path, capsys):
    assert main(["report", "match_count", sf001]) == 0
    assert "n_matched" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["report", "top_patterns", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 20
    cleaned = str(tmp_path / "cleaned")
    spark.read.parquet(f"{sf001}/inspection_raw.parquet").drop("source_file", "landed_at").write.parquet(cleaned)
    mapping = str(tmp_path / "mapping")
    assert main(["lookup", cleaned, mapping, "--catalog", f"{sf001}/decoder_catalog.parquet"]) == 0
    assert main(["export", cleaned, mapping, str(tmp_path / "export")]) == 0
    assert "matched rows written" in capsys.readouterr().out
