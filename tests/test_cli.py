"""The command-line runner lists the jobs and writes a job's result."""

import os

from tickstack.__main__ import jobs, main
from tickstack.plans import bars


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    for name in ("weekly_ranking", "minute_ticks", "archive_bars", "realtime_tick_index", "trade_bars"):
        assert name in jobs() and name in listed


def test_runs_a_job_to_a_folder(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "ranking")
    assert main(["weekly_ranking", d, "--as-of", "2024-03-06", "--out", out]) == 0
    assert spark.read.parquet(out).count() == bars.weekly_ranking(spark, d).count()


def test_runs_publish_snapshot_quarantine_and_index(spark, data_root, scratch, capsys):
    from tickstack.sinks.index import read_requests

    d = os.path.join(data_root, "sf0.01")
    at = lambda name: f"{scratch}/{name}"
    assert main(["run_publish_daily_bars", d, "--set", f"topic_path={at('topic')}", "--set", f"snapshot_path={at('snap')}"]) == 0
    assert spark.read.parquet(at("topic")).count() == spark.read.json(at("snap")).count() > 0
    assert main(["run_payload_audit", d, "--set", f"quarantine_path={at('bad')}"]) == 0
    assert spark.read.parquet(at("bad") + "/tick_messages").count() > 0
    assert main(["run_snapshots", d, "--set", f"snapshot_root={at('snaps')}"]) == 0
    assert spark.read.json(at("snaps") + "/tick_messages").count() > 0
    assert main(["run_ranking_on_tables", d, "--as-of", "2024-03-06", "--set", f"index={at('index')}"]) == 0
    assert read_requests(spark, at("index")).count() == bars.weekly_ranking(spark, d).count()
    printed = capsys.readouterr().out
    assert all(name in printed for name in ("row_counts", "sorted_ticker_report", "symbol_week_bars"))
