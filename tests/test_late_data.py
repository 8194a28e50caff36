"""Late bars and the intraday ranking, on rows made up for the tests."""

import datetime as dt
import json

from tickstack.plans import bars, late_bars
from tickstack.schemas import ARCHIVE
from tickstack.sinks.index import read_requests
from tickstack.streaming import intraday

UTC = dt.timezone.utc


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def bar(ticker, day, close, arrival, volume=1, start=100.0):
    return (ticker, day and f"{day} 00:00:00", start, start, start, close, volume, at(arrival))


def test_stale_rankings(spark, scratch):
    in_time, late = "2024-01-08 01:00:00", "2024-01-08 01:00:01"
    rows = [
        bar("AAA", "2024-01-02", 110.0, in_time), bar("BBB", "2024-01-02", 105.0, in_time), bar("CCC", "2024-01-02", 101.0, in_time),
        bar("BBB", "2024-01-02", 120.0, late),  # passes AAA, which moves down; CCC keeps its place
        bar("AAA", "2024-01-03", 110.0, in_time), bar("AAA", "2024-01-03", 110.004, late),  # within the tolerance
        bar("DDD", "2024-01-04", None, in_time), bar("DDD", "2024-01-04", 100.0, late),
        bar("EEE", "2024-01-05", 100.0, in_time), bar("EEE", "2024-01-05", 100.0, late, volume=2),
        bar(None, "2024-01-06", 100.0, late), bar("AAA", "2024-01-07", 100.0, late), bar("AAA", None, 100.0, late),
    ]
    spark.createDataFrame(rows * 2, ARCHIVE).write.parquet(f"{scratch}/bar_archive.parquet")
    got = {(r.ticker, r.date_only.day): tuple(r)[4:] for r in late_bars.stale_rankings(spark, scratch, index=f"{scratch}/index").collect()}
    assert got == {
        ("AAA", 2): (110.0, 110.0, 10.0, 10.0, 1, 2), ("BBB", 2): (105.0, 120.0, 5.0, 20.0, 2, 1),
        ("DDD", 4): (None, 100.0, None, 0.0, 1, 1), ("EEE", 5): (100.0, 100.0, 0.0, 0.0, 1, 1), (None, 6): (None, 100.0, None, 0.0, None, 1)}
    sent = [json.loads(r.document) for r in read_requests(spark, f"{scratch}/index").collect()]
    assert {(d.get("ticker"), d["close"], d["rank_in_day"]) for d in sent} == {
        ("AAA", 110.0, 2), ("BBB", 120.0, 1), ("DDD", 100.0, 1), ("EEE", 100.0, 1), (None, 100.0, 1)}


def test_new_states_are_the_backfill(spark, data_root):
    for name in ("sf0.001", "odd"):
        d = f"{data_root}/{name}"
        now = late_bars.new_documents(late_bars.compared_rankings(bars.load_archive(spark, d)))
        assert sorted(map(str, now.collect())) == sorted(map(str, bars.weekly_ranking_backfill(spark, d).drop("week_start").collect()))


def test_intraday_ranking_across_a_restart(spark, scratch):
    inbox = f"{scratch}/tick_messages"
    schema = "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"

    def land(*messages):
        rows = [("ticks", 0, offset, at(arrival), 0, b"k", json.dumps(records).encode()) for offset, arrival, records in messages]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)

    def run():
        messages = spark.readStream.schema(schema).parquet(inbox)
        intraday.start_latest_ticks(messages, f"{scratch}/latest", f"{scratch}/checkpoint", None).awaitTermination()
        state = intraday.read_resolved(spark, f"{scratch}/latest", intraday.LATEST_SCHEMA, intraday.latest_ticks)
        return {(r.ticker, r.trade_date.day): tuple(r)[3:] for r in intraday.rank_latest(state, archive).collect()}

    tick = lambda ticker, time, price: {"ticker": ticker, "time": time, "price": price}
    archive = spark.createDataFrame([
        bar("AAA", "2024-01-02", 100.0, "2024-01-02 12:00:00"), bar("AAA", "2024-01-03", None, "2024-01-03 12:00:00"),
        bar("AAA", "2024-01-04", 500.0, "2024-01-04 12:00:00"), bar("BBB", "2024-01-03", 0.0, "2024-01-03 12:00:00"),
        bar("CCC", "2024-01-03", 50.0, "2024-01-03 12:00:00")], ARCHIVE)
    land((1, "2024-01-04 03:00:00", [tick("AAA", "09:30:00", 104.0), tick("AAA", "09:30:00", 105.0), tick("AAA", "09:15:00", 1.0), tick("BBB", "09:30:00", 7.0)]),
         (2, "2024-01-04 03:00:00", [tick("CCC", "09:31:00", 55.0), tick("CCC", "09:32:00", None), tick(None, "09:32:00", 5.0), tick("CCC", "soon", 5.0)]),
         (3, "2024-01-04 17:30:00", [tick("CCC", "14:45:00", 99.0)]))  # half past midnight at the exchange
    first = {("AAA", 4): (105.0, 100.0, 5.0, 2), ("BBB", 4): (7.0, 0.0, None, 3), ("CCC", 4): (55.0, 50.0, 10.0, 1)}
    assert run() == first
    assert run() == first
    land((4, "2024-01-05 03:00:00", [tick("AAA", "09:30:00", 550.0)]), (5, "2024-01-04 04:00:00", [tick("AAA", "10:30:00", 120.0)]))
    assert run() == first | {("AAA", 4): (120.0, 100.0, 20.0, 1), ("CCC", 4): (55.0, 50.0, 10.0, 2), ("AAA", 5): (550.0, 500.0, 10.0, 1)}
