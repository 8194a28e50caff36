"""Whole jobs with their sinks: the ranking job's reports and index write, the publishers'
topic and snapshot writes, the audit's quarantine, and the smaller named building blocks."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from helpers import parsed_json
from tickstack.functions.payloads import parse_bar_payload, parse_tick_payload
from tickstack.functions.times import format_bar_time, format_tick_time, to_exchange_time
from tickstack.operators.messages import filter_ticker, tag_ticker
from tickstack.plans import bars, messages, quotes, ticks
from tickstack.plans.bars import run_weekly_ranking
from tickstack.sinks.index import BulkIndexWriter, FolderTransport, index_actions, read_requests
from tickstack.sources.files import table_path


def test_weekly_ranking_job_reports_and_indexes(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    reports = {}
    target = os.path.join(scratch, "index")
    writer = BulkIndexWriter(FolderTransport(target))
    ranking = run_weekly_ranking(
        spark, table_path(d, "bar_archive"), "2024-03-06",
        write_index=lambda df: writer.write(index_actions(df, "stock_historical", id_cols=["ticker", "time"])),
        report=lambda name, df: reports.__setitem__(name, df.collect()),
    )
    assert {r.stage: r.rows for r in reports["row_counts"]} == {r.stage: r.rows for r in bars.row_counts(spark, d).collect()}
    assert len(reports["sorted_ticker_report"]) == bars.sorted_ticker_report(spark, d).count()
    assert {r.time for r in reports["symbol_week_bars"]} == {r.time for r in bars.symbol_week_bars(spark, d).collect()}
    assert read_requests(spark, target).count() == ranking.count() == bars.weekly_ranking(spark, d).count()


def test_weekly_ranking_job_on_missing_archive(spark, scratch):
    ranking = run_weekly_ranking(spark, os.path.join(scratch, "nothing-here"), "2024-03-06",
                                 write_index=lambda df: (_ for _ in ()).throw(AssertionError("indexed an empty archive")))
    assert ranking.count() == 0 and len(ranking.columns) == 13


def test_daily_publisher_writes_topic_and_snapshot(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    topic, snap = os.path.join(scratch, "topic"), os.path.join(scratch, "snapshot")
    quotes.run_publish_daily_bars(spark, d, snap, topic_path=topic)
    quotes.run_publish_daily_bars(spark, d, snap, topic_path=topic)
    written = spark.read.parquet(topic)
    assert written.count() == 2 * quotes.publish_daily_bars(spark, d).count()
    assert set(written.columns) >= {"key", "value", "topic", "timestamp"}
    snapshot = spark.read.json(snap).collect()
    want = {bytes(m.key).decode(): parsed_json(m.value) for m in quotes.publish_daily_bars(spark, d).collect()}
    assert {r.ticker: [x.asDict() for x in r.records] for r in snapshot} == want


def test_tick_publisher_writes_topic_and_snapshot(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    topic, snap = os.path.join(scratch, "topic"), os.path.join(scratch, "snapshot")
    ticks.run_publish_minute_ticks(spark, d, snap, topic_path=topic)
    assert spark.read.parquet(topic).count() == ticks.publish_minute_ticks(spark, d).count()
    snapshot = {r.ticker: r for r in spark.read.json(snap).collect()}
    trades = spark.read.parquet(table_path(d, "trades"))
    last = trades.groupBy("ticker").agg(F.max(F.struct("fetched_at", "poll_id")).alias("m")).collect()
    assert set(snapshot) == {r.ticker for r in last}


def test_audit_quarantines_invalid_messages(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    audit = messages.run_payload_audit(spark, d, scratch)
    bad = {(r.source, r.partition, r.offset) for r in audit.filter("not valid").collect()}
    held = set()
    for table in ("bar_messages", "tick_messages"):
        held |= {(table, r.partition, r.offset) for r in spark.read.parquet(os.path.join(scratch, table)).collect()}
    assert held == bad and bad


def test_named_building_blocks(spark):
    # A made-up message and vendor times.
    df = spark.createDataFrame(
        [(b"AAA", '[{"ticker":"AAA","time":"2024-01-08 00:00:00","open":1.0}]', "2024-01-08", "2024-01-10 09:15:03",
          dt.datetime(2024, 1, 10, 17, 30))],
        "key binary, payload string, day string, stamp string, ts timestamp",
    )
    r = df.select(
        F.size(parse_bar_payload("payload")).alias("bars"), F.size(parse_tick_payload("payload")).alias("ticks"),
        format_bar_time("day").alias("bar_time"), format_tick_time("stamp").alias("tick_time"),
        format_tick_time(F.lit("09:15:03")).alias("tick_time2"), to_exchange_time("ts").alias("wall"),
    ).first()
    assert (r.bars, r.ticks, r.bar_time, r.tick_time, r.tick_time2) == (1, 1, "2024-01-08 00:00:00", "09:15:03", "09:15:03")
    assert r.wall == dt.datetime(2024, 1, 11, 0, 30)
    tagged = tag_ticker(df.select("key"))
    assert tagged.first().ticker == "AAA"
    assert filter_ticker(tagged, "AAA").count() == 1 and filter_ticker(tagged, "aaa").count() == 0


def test_kafka_paths_ask_for_the_kafka_source(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from tickstack.streaming.archive import run_archive_from_topic

    with pytest.raises(AnalysisException, match="(?i)kafka"):
        run_archive_from_topic(spark, "broker:9092", os.path.join(scratch, "a"), os.path.join(scratch, "c"))


def test_preview_rows_come_from_the_archive(spark, data_root):
    from collections import Counter

    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    rows = Counter(tuple(r) for r in bars.archive_preview(spark, d).collect())
    archive = Counter(tuple(r) for r in bars.load_archive(spark, d).collect())
    assert sum(rows.values()) == min(5, sum(archive.values()))
    assert all(archive[r] >= n for r, n in rows.items())


def test_row_checks_on_an_empty_archive(spark, scratch):
    from tickstack.operators.reports import has_rows, row_counts
    from tickstack.sources.archive import read_archive

    empty = read_archive(spark, os.path.join(scratch, "empty"))
    assert has_rows(empty).first().has_rows is False
    assert {r.stage: r.rows for r in row_counts(empty, empty).collect()} == {"raw": 0, "clean": 0}


def test_snapshots_and_ranking_index_helpers(spark, data_root, scratch):
    from tickstack.plans.bars import index_ranking

    d = os.path.join(data_root, "sf0.01")
    messages.run_snapshots(spark, d, scratch)
    messages.run_snapshots(spark, d, scratch)
    assert spark.read.json(os.path.join(scratch, "bar_messages")).count() == messages.latest_bar_snapshot(spark, d).count()
    assert spark.read.json(os.path.join(scratch, "tick_messages")).count() == messages.latest_tick_snapshot(spark, d).count()
    target = os.path.join(scratch, "index")
    index_ranking(BulkIndexWriter(FolderTransport(target)))(bars.weekly_ranking(spark, d))
    actions = [json.loads(r.action) for r in read_requests(spark, target).collect()]
    ids = {a["index"]["_id"] for a in actions}
    assert len(ids) == len(actions) == bars.weekly_ranking(spark, d).count()
    assert {a["index"]["_index"] for a in actions} == {"stock_historical"}
