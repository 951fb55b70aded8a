"""The command line runs named jobs and the map export."""

from __future__ import annotations

from vintagekit.__main__ import main
from vintagekit.session import fresh_dir


def test_query_and_map_commands(spark, sf001, capsys):
    out = fresh_dir(spark, "cli-test")
    assert main(["query", "first_appearance", sf001, "--out", f"{out}/fa"]) == 0
    assert spark.read.parquet(f"{out}/fa").count() > 0
    assert main(["query", "no_such_job", sf001]) == 2
    assert "unknown query" in capsys.readouterr().err
    assert main(["map", sf001, f"{out}/map_csv"]) == 0
    header = spark.read.text(f"{out}/map_csv").filter("value LIKE 'opeid,%'").count()
    assert header == 1


def test_stream_command_processes_landing(spark, sf001):
    from vintagekit.sources.tables import read_table
    from vintagekit.streaming import history_streams as HS

    landing = fresh_dir(spark, "cli-landing")
    read_table(spark, sf001, "release_rows").write.parquet(landing)
    root = fresh_dir(spark, "cli-stream")
    assert main(["stream", "rows_per_release", landing, root]) == 0
    got = HS.rows_per_release_result(spark, root)
    assert got.agg({"n_rows": "sum"}).first()[0] == read_table(spark, sf001, "release_rows").count()


def test_explain_prints_plan(spark, sf001, capsys):
    assert main(["explain", "first_appearance", sf001]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "PushedFilters" in out
