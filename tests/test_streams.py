"""Streams equal their batch versions, and a restart on the checkpoint appends only new input."""

import os

import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, parsed_json
from tickstack.operators.messages import flatten_messages
from tickstack.plans import ticks
from tickstack.plans.messages import latest_tick_snapshot
from tickstack.schemas import BAR_RECORD, MESSAGE, TRADES
from tickstack.sources.files import read_parquet, stream_parquet
from tickstack.streaming.archive import read_json_archive, start_archive
from tickstack.streaming.common import await_done
from tickstack.streaming.publisher import read_published, read_tick_snapshot, start_publisher
from tickstack.streaming.realtime import dedup_within_watermark, realtime_tick_index


def split_table(src, column, parts):
    """``src`` cut into ``parts`` tables on ``column``, so each group stays in one part."""
    table = pq.read_table(src)
    values = sorted(set(table.column(column).to_pylist()))
    step = len(values) // parts + 1
    out = []
    for i in range(parts):
        keep = set(values[i * step:(i + 1) * step])
        out.append(table.filter([v in keep for v in table.column(column).to_pylist()]))
    return out


def arrive(inbox, i, table):
    """A new input file lands in the stream's folder."""
    pq.write_table(table, os.path.join(inbox, f"part-{i}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_restart_appends_only_new_files(spark, data_root, scratch, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    src = os.path.join(base, "bar_messages.parquet")
    parts = split_table(src, "offset", 2)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    archive, checkpoint = os.path.join(scratch, "archive"), os.path.join(scratch, "checkpoint")

    arrive(inbox, 0, parts[0])
    await_done(start_archive(stream_parquet(spark, inbox, MESSAGE), archive, checkpoint, None))
    first = read_json_archive(spark, archive).count()
    await_done(start_archive(stream_parquet(spark, inbox, MESSAGE), archive, checkpoint, None))
    assert read_json_archive(spark, archive).count() == first

    arrive(inbox, 1, parts[1])
    await_done(start_archive(stream_parquet(spark, inbox, MESSAGE), archive, checkpoint, None))
    want = flatten_messages(read_parquet(spark, src, MESSAGE), BAR_RECORD).collect()
    assert_same_rows(read_json_archive(spark, archive).collect(), want, "archive")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tick_publisher_stream_equals_batch_across_restarts(spark, data_root, scratch, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    src = os.path.join(base, "trades.parquet")
    parts = split_table(src, "poll_id", 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    topic, snap, checkpoint = (os.path.join(scratch, n) for n in ("topic", "snapshot", "checkpoint"))
    for i, part in enumerate(parts):
        arrive(inbox, i, part)
        await_done(start_publisher(stream_parquet(spark, inbox, TRADES), topic, snap, checkpoint, None))
    got = {r.poll_id: (bytes(r.key), parsed_json(r.value)) for r in read_published(spark, topic).collect()}
    want = {r.poll_id: (bytes(r.key), parsed_json(r.value)) for r in ticks.publish_minute_ticks(spark, base).collect()}
    assert got == want
    published = spark.read.parquet(topic)
    latest = {r.ticker: r for r in read_tick_snapshot(spark, snap).collect()}
    want_latest = {r.ticker: r for r in latest_tick_snapshot(spark, _as_topic_dir(spark, published, scratch)).collect()}
    assert set(latest) == set(want_latest)
    for t, r in latest.items():
        assert [tuple(x) for x in r.records] == [tuple(x) for x in want_latest[t].records]


def _as_topic_dir(spark, published, scratch):
    from pyspark.sql import functions as F

    from tickstack.sinks.topics import header_value

    folder = os.path.join(scratch, "as_table")
    published.select(
        "key", "value", "topic", F.lit(0).alias("partition"), header_value("poll_id").cast("long").alias("offset"),
        "timestamp", F.lit(0).alias("timestampType"),
    ).coalesce(1).write.parquet(os.path.join(folder, "tick_messages.parquet"))
    return folder


def test_realtime_index_upserts_collapse_repeats(spark, data_root):
    out = realtime_tick_index(spark, os.path.join(data_root, "sf0.01"))
    keys = [(r.ticker, r.local_date, r.total_minutes) for r in out.collect()]
    assert len(keys) == len(set(keys))
    assert all(all(k is not None for k in key) for key in keys)


def test_watermark_dedup_drops_only_repeats(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from tickstack.functions.times import local_date
    from tickstack.plans.ticks import realtime_rows

    src = os.path.join(data_root, "sf0.01", "tick_messages.parquet")
    rows = realtime_rows(stream_parquet(spark, src, MESSAGE)).withColumn("local_date", local_date("kafka_ts", "Asia/Ho_Chi_Minh"))
    q = (dedup_within_watermark(rows, "1 hour").writeStream.format("memory").queryName("dedup_watermark_test")
         .outputMode("append").option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start())
    await_done(q)
    got = spark.table("dedup_watermark_test")
    batch = realtime_rows(read_parquet(spark, src, MESSAGE)).withColumn("local_date", local_date("kafka_ts", "Asia/Ho_Chi_Minh"))
    key = ["ticker", "local_date", "id"]
    assert got.count() == batch.select(*key).distinct().count()
    assert got.select(*key).distinct().count() == got.count()


def test_archive_then_ranking_job_equals_topic_ranking(spark, data_root, scratch):
    from tickstack.plans.bars import run_weekly_ranking
    from tickstack.plans.messages import ranking_from_topic

    d = os.path.join(data_root, "sf0.01")
    archive, checkpoint = os.path.join(scratch, "archive"), os.path.join(scratch, "checkpoint")
    await_done(start_archive(stream_parquet(spark, os.path.join(d, "bar_messages.parquet"), MESSAGE), archive, checkpoint, None))
    ranking = run_weekly_ranking(spark, archive, "2024-03-06", fmt="json")
    assert read_json_archive(spark, archive).count() > 0
    assert_same_rows(ranking.collect(), ranking_from_topic(spark, d).collect(), "archive then rank")


def test_date_partitioned_archive_prunes_and_ranks_the_same(spark, data_root, scratch):
    from tickstack.functions.times import last_week_range
    from tickstack.plans.bars import run_weekly_ranking
    from tickstack.plans.messages import ranking_from_topic
    from tickstack.sources.archive import read_archive

    d = os.path.join(data_root, "sf0.01")
    archive, checkpoint = os.path.join(scratch, "archive"), os.path.join(scratch, "checkpoint")
    src = stream_parquet(spark, os.path.join(d, "bar_messages.parquet"), MESSAGE)
    await_done(start_archive(src, archive, checkpoint, None))
    whole = read_archive(spark, archive, "json")
    assert whole.columns == read_json_archive(spark, archive).columns
    assert_same_rows(whole.collect(), flatten_messages(read_parquet(spark, os.path.join(d, "bar_messages.parquet"), MESSAGE), BAR_RECORD).collect(), "partitioned archive")
    week = read_archive(spark, archive, "json", dates=last_week_range("2024-03-06"))
    assert "PartitionFilters: [isnotnull(bar_date" in week._jdf.queryExecution().executedPlan().toString()
    ranking = run_weekly_ranking(spark, archive, "2024-03-06", fmt="json")
    assert_same_rows(ranking.collect(), ranking_from_topic(spark, d).collect(), "pruned ranking")


def test_watermark_dedup_keeps_first_and_drops_late(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    from tickstack.functions.times import local_date
    from tickstack.plans.ticks import realtime_rows

    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)

    # Made-up tick messages: a first delivery, a repeat of the same minute, and a late one.
    def message(offset, arrival, time, price, trade):
        value = f'[{{"ticker":"AAA","time":"{time}","price":{price},"id":"{trade}","total_minutes":{int(time[:2]) * 60 + int(time[3:5]) - 555}}}]'
        return {"key": b"AAA", "value": value.encode(), "topic": "t", "partition": 0, "offset": offset,
                "timestamp": arrival, "timestampType": 0}

    def land(i, rows):
        table = pa.Table.from_pylist(rows, schema=pa.schema([
            ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
            ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())]))
        pq.write_table(table, os.path.join(inbox, f"part-{i}.parquet"))

    utc = dt.timezone.utc
    checkpoint, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")

    def run():
        rows = realtime_rows(stream_parquet(spark, inbox, MESSAGE)).withColumn("local_date", local_date("kafka_ts", "Asia/Ho_Chi_Minh"))
        q = (dedup_within_watermark(rows, "1 hour").writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(out))
        await_done(q)

    land(0, [message(1, dt.datetime(2024, 1, 10, 7, 0, tzinfo=utc), "13:30:00", 1.0, "t1"),
             message(2, dt.datetime(2024, 1, 10, 7, 5, tzinfo=utc), "14:00:00", 2.0, "t2")])
    run()
    land(1, [message(3, dt.datetime(2024, 1, 10, 7, 10, tzinfo=utc), "14:00:00", 2.0, "t2"),
             message(4, dt.datetime(2024, 1, 10, 7, 11, tzinfo=utc), "09:20:00", 3.0, "t0")])
    run()
    got = sorted((r.time, r.price) for r in spark.read.parquet(out).collect())
    assert got == [("13:30:00", 1.0), ("14:00:00", 2.0)]


def test_parquet_archive_partitioned_by_date(spark, data_root, scratch):
    from tickstack.functions.times import last_week_range
    from tickstack.sources.archive import read_archive

    d = os.path.join(data_root, "sf0.01")
    src_path = os.path.join(d, "bar_messages.parquet")
    archive, checkpoint = os.path.join(scratch, "archive"), os.path.join(scratch, "checkpoint")
    await_done(start_archive(stream_parquet(spark, src_path, MESSAGE), archive, checkpoint, None, fmt="parquet"))
    rows = flatten_messages(read_parquet(spark, src_path, MESSAGE), BAR_RECORD)
    assert_same_rows(read_archive(spark, archive).collect(), rows.collect(), "parquet archive")
    start, end = last_week_range("2024-03-06")
    week = read_archive(spark, archive, dates=(start, end)).collect()
    assert week and all(r.time is not None and start.isoformat() <= r.time[:10] <= end.isoformat() for r in week)


def test_rewrite_json_archive_into_partitioned_parquet(spark, data_root, scratch):
    from tickstack.functions.times import last_week_range
    from tickstack.plans.bars import rank_last_week
    from tickstack.sinks.archive import rewrite_archive
    from tickstack.sources.archive import read_archive

    d = os.path.join(data_root, "sf0.01")
    source, target = os.path.join(scratch, "json"), os.path.join(scratch, "parquet")
    await_done(start_archive(stream_parquet(spark, os.path.join(d, "bar_messages.parquet"), MESSAGE), source, os.path.join(scratch, "ck"), None))
    rewrite_archive(spark, source, target)
    assert_same_rows(read_archive(spark, target).collect(), read_json_archive(spark, source).collect(), "rewritten archive")
    week = read_archive(spark, target, dates=last_week_range("2024-03-06"))
    assert_same_rows(rank_last_week(week, "2024-03-06").collect(), rank_last_week(read_json_archive(spark, source), "2024-03-06").collect(), "ranking")
    with pytest.raises(FileExistsError):
        rewrite_archive(spark, source, target)


def test_compacted_index_state_equals_the_full_read(spark, data_root, scratch):
    from tickstack.streaming.common import await_done as wait
    from tickstack.streaming.realtime import compact_index, keyed_tick_rows, read_index_state, upsert_sink

    src = os.path.join(data_root, "sf0.01", "tick_messages.parquet")
    parts = split_table(src, "offset", 3)
    inbox, store, checkpoint = (os.path.join(scratch, n) for n in ("inbox", "store", "ck"))
    os.makedirs(inbox)
    full = None

    def run():
        sink = upsert_sink(store)
        query = (stream_parquet(spark, inbox, MESSAGE).writeStream
                 .foreachBatch(lambda batch, batch_id: sink(keyed_tick_rows(batch), batch_id))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        wait(query)

    for i, part in enumerate(parts):
        arrive(inbox, i, part)
        run()
        if i == 1:
            assert compact_index(spark, store) is not None
            assert compact_index(spark, store) == compact_index(spark, store)
    full = read_index_state(spark, store).collect()
    rows = keyed_tick_rows(read_parquet(spark, src, MESSAGE))
    from tickstack.streaming.realtime import last_written
    assert_same_rows(full, last_written(rows).collect(), "compacted plus later batches")
    assert os.path.isdir(os.path.join(store, "_compacted"))


def test_compacted_tick_snapshot_equals_the_full_read(spark, data_root, scratch):
    from tickstack.streaming.publisher import compact_tick_snapshot, read_tick_snapshot

    parts = split_table(os.path.join(data_root, "sf0.01", "trades.parquet"), "poll_id", 3)
    inbox, topic, snap, checkpoint = (os.path.join(scratch, n) for n in ("inbox", "topic", "snap", "ck"))
    os.makedirs(inbox)
    for i, part in enumerate(parts):
        arrive(inbox, i, part)
        await_done(start_publisher(stream_parquet(spark, inbox, TRADES), topic, snap, checkpoint, None))
        if i == 1:
            before = {r.ticker: r.fetched_at for r in read_tick_snapshot(spark, snap).collect()}
            assert compact_tick_snapshot(spark, snap) is not None
            assert {r.ticker: r.fetched_at for r in read_tick_snapshot(spark, snap).collect()} == before
    after = {r.ticker: (r.fetched_at, [tuple(x) for x in r.records]) for r in read_tick_snapshot(spark, snap).collect()}
    published = spark.read.parquet(topic)
    want = {r.ticker: (r.fetched_at, [tuple(x) for x in r.records]) for r in latest_tick_snapshot(spark, _as_topic_dir(spark, published, scratch)).collect()}
    assert {t: v[0] for t, v in after.items()} == {t: v[0] for t, v in want.items()}


def copies(rows):
    return sorted((r.ticker or "", r.time or "", r.close or 0.0, str(r.kafka_ts)) for r in rows.collect())


def test_one_archive_keeps_the_rows_of_every_writer(spark, data_root, scratch):
    """A stream, a backfill, a rewrite and the stream going on into the new archive: every row once."""
    from tickstack.sinks.archive import rewrite_archive, write_archive
    from tickstack.sources.archive import read_archive

    src = os.path.join(data_root, "sf0.01", "bar_messages.parquet")
    parts = split_table(src, "offset", 3)
    inbox, old, new, checkpoint = (os.path.join(scratch, n) for n in ("inbox", "old", "new", "ck"))
    os.makedirs(inbox)
    arrive(inbox, 0, parts[0])
    await_done(start_archive(stream_parquet(spark, inbox, MESSAGE), old, checkpoint, None))
    pq.write_table(parts[1], os.path.join(scratch, "history.parquet"))
    write_archive(flatten_messages(read_parquet(spark, os.path.join(scratch, "history.parquet"), MESSAGE), BAR_RECORD), old, "json")
    rewrite_archive(spark, old, new, "json", "parquet")
    arrive(inbox, 1, parts[2])
    for _ in range(2):  # the second start finds nothing new
        await_done(start_archive(stream_parquet(spark, inbox, MESSAGE), new, checkpoint, None, fmt="parquet"))
    whole = flatten_messages(read_parquet(spark, src, MESSAGE), BAR_RECORD)
    assert copies(read_archive(spark, new)) == copies(whole)
    # Another stream of its own counts its batches from 0 too.
    await_done(start_archive(stream_parquet(spark, inbox, MESSAGE), new, checkpoint + "2", None, fmt="parquet"))
    assert read_archive(spark, new).count() > whole.count()
    # A load that broke off is not read.
    os.remove(os.path.join(new, next(n for n in os.listdir(new) if n.endswith("-0")), "_SUCCESS"))
    assert read_archive(spark, new).count() < whole.count() * 2


def test_impossible_dates_stay_text(spark, scratch):
    import datetime as dt

    from tickstack.plans.bars import run_weekly_ranking
    from tickstack.schemas import ARCHIVE
    from tickstack.sinks.archive import write_archive
    from tickstack.sources.archive import read_archive

    at = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    times = ["2024-99-99 00:00:00", "2024-02-27 00:00:00", "2024-01-02 00:00:00", None, "not a time"]
    write_archive(spark.createDataFrame([("AAA", t, 1.0, 1.0, 1.0, 2.0, 5, at) for t in times], ARCHIVE), scratch + "/a")
    assert {r.time for r in read_archive(spark, scratch + "/a").collect()} == set(times)
    assert [r.time for r in run_weekly_ranking(spark, scratch + "/a", "2024-03-06").collect()] == [times[1]]


def test_broken_off_writes_are_ignored_and_made_again(spark, scratch):
    from pyspark.sql import functions as F

    from tickstack.streaming.common import compact, read_resolved, table_sink

    newest = lambda df: df.groupBy("k").agg(F.max("v").alias("v"))
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, v long")
    schema, store = rows(("a", 1)).schema, f"{scratch}/store"
    state = lambda: dict(map(tuple, read_resolved(spark, store, schema, newest).collect()))
    sink = table_sink(store)
    sink(rows(("a", 1), ("b", 1)), 0)
    sink(rows(("a", 2)), 1)
    os.makedirs(f"{store}/_compacted/upto=1")  # a compaction that died before its end
    assert state() == {"a": 2, "b": 1}
    sink(rows(("c", 3)), 2)
    os.remove(f"{store}/batch_id=2/_SUCCESS")  # a batch that is still being written
    assert state() == {"a": 2, "b": 1}
    assert compact(spark, store, schema, newest) == 1 and state() == {"a": 2, "b": 1}
    sink(rows(("c", 3)), 2)
    assert state() == {"a": 2, "b": 1, "c": 3}
    assert compact(spark, store, schema, newest) == 2 and compact(spark, store, schema, newest) == 2
    assert state() == {"a": 2, "b": 1, "c": 3}


def test_snapshot_tie_goes_to_the_later_poll(spark, scratch):
    import datetime as dt

    from tickstack.streaming.publisher import publish_batch

    at = dt.datetime(2024, 1, 10, 3, tzinfo=dt.timezone.utc)
    trade = lambda poll, price: spark.createDataFrame([(poll, poll, "AAA", dt.date(2024, 1, 10), "09:20:00", price, 1, "Buy", "x", at)], TRADES)
    publish = publish_batch(f"{scratch}/topic", f"{scratch}/snap")
    publish(trade(9, 2.0), 0)
    publish(trade(8, 1.0), 1)
    assert [(r.poll_id, r.records[0].price) for r in read_tick_snapshot(spark, f"{scratch}/snap").collect()] == [(9, 2000.0)]


def test_stream_dedup_keeps_trades_without_an_id(spark, scratch):
    import datetime as dt

    at = dt.datetime(2024, 1, 10, 3, tzinfo=dt.timezone.utc)
    cols = "ticker string, local_date string, id string, time string, price double, volume long, match_type string, total_minutes int, event_time timestamp"
    rows = [("A", "d", i, "09:20:00", p, 1, "Buy", 5, at) for i, p in ((None, 1.0), (None, 2.0), (None, 2.0), ("x", 1.0), ("x", 1.0))]
    spark.createDataFrame(rows, cols).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(cols).parquet(f"{scratch}/in")
    await_done(dedup_within_watermark(stream).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck")
               .trigger(availableNow=True).start(f"{scratch}/out"))
    assert sorted((r.id or "", r.price) for r in spark.read.parquet(f"{scratch}/out").collect()) == [("", 1.0), ("", 2.0), ("x", 1.0)]


def test_backlog_in_several_batches_gives_the_same_index(spark, data_root, scratch):
    from tickstack.market import DEFAULT_MARKET
    from tickstack.streaming.realtime import read_index_state, start_upserts, upsert_sink

    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for i, part in enumerate(split_table(os.path.join(data_root, "sf0.001", "tick_messages.parquet"), "offset", 3)):
        arrive(inbox, i, part)
    states = []
    for files in (1, 10):
        store = f"{scratch}/store{files}"
        await_done(start_upserts(stream_parquet(spark, inbox, MESSAGE, files), [upsert_sink(store)], f"{scratch}/ck{files}", None, DEFAULT_MARKET))
        assert len([n for n in os.listdir(store) if n.startswith("batch_id=")]) == (3 if files == 1 else 1)
        states.append(read_index_state(spark, store).collect())
    assert_same_rows(*states, "batches")


def test_landed_ticks_in_many_files_lose_no_record_to_the_watermark(spark, scratch):
    """The newest ticks come first, in more files than two micro-batches of a live stream hold: the
    watermark of one batch drops late rows from the next but one on."""
    import datetime as dt

    import pyarrow as pa

    from tickstack.sources.files import FILES_PER_BATCH
    from tickstack.streaming.realtime import tick_dedup_watermark

    inbox = os.path.join(scratch, "tick_messages.parquet")
    os.makedirs(inbox)
    last = dt.datetime(2024, 6, 28, 7, 0, tzinfo=dt.timezone.utc)
    n = 2 * FILES_PER_BATCH + 5
    for i in range(n):
        # Made-up tick messages, a day apart; each file repeats its own trade.
        value = f'[{{"ticker":"AAA","time":"13:30:00","price":1.0,"id":"t{i}","total_minutes":255}}]'.encode()
        rows = [{"key": b"AAA", "value": value, "topic": "t", "partition": 0, "offset": 2 * i + k,
                 "timestamp": last - dt.timedelta(days=i), "timestampType": 0} for k in range(2)]
        arrive(inbox, i, pa.Table.from_pylist(rows, schema=pa.schema([
            ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
            ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])))
        os.utime(os.path.join(inbox, f"part-{i}.parquet"), (1_700_000_000 + i,) * 2)
    got = [r.id for r in tick_dedup_watermark(spark, scratch).collect()]
    assert sorted(got) == sorted(f"t{i}" for i in range(n))


def test_polls_that_span_micro_batches_are_published_whole(spark, data_root, scratch):
    """Every poll's rows are dealt out over four files, each a micro-batch of its own; the stream is restarted
    between them."""
    inbox = os.path.join(scratch, "trades.parquet")
    os.makedirs(inbox)
    trades = pq.read_table(os.path.join(data_root, "sf0.01", "trades.parquet")).slice(0, 4000)
    topic, snap, checkpoint = (os.path.join(scratch, n) for n in ("topic", "snapshot", "checkpoint"))
    for first in (0, 2):
        for i in (first, first + 1):
            arrive(inbox, i, trades.take(list(range(i, len(trades), 4))))
        await_done(start_publisher(stream_parquet(spark, inbox, TRADES, 1), topic, snap, checkpoint, None))
    assert len([n for n in os.listdir(topic) if n.startswith("batch_id=")]) == 4
    want = {r.poll_id: (bytes(r.key), parsed_json(r.value)) for r in ticks.publish_minute_ticks(spark, scratch).collect()}
    assert {r.poll_id: (bytes(r.key), parsed_json(r.value)) for r in read_published(spark, topic).collect()} == want
    for r in read_tick_snapshot(spark, snap).collect():
        assert len(r.records) == len(want[r.poll_id][1])


def test_polls_leave_the_state_of_a_live_publisher(spark, data_root, scratch):
    import datetime as dt

    from tickstack.streaming.publisher import whole_polls

    at = dt.datetime(2024, 1, 10, 3, tzinfo=dt.timezone.utc)
    trade = lambda poll, day: (poll, poll, "AAA", dt.date(2024, 1, 10), "09:20:00", 1.0, 1, "Buy", "x", at + dt.timedelta(days=day))
    inbox = os.path.join(scratch, "inbox")
    for polls in ([(1, 0)], [(2, 9)], [(3, 9)], [(4, 0), (5, 9)]):
        spark.createDataFrame([trade(*p) for p in polls], TRADES).coalesce(1).write.mode("append").parquet(inbox)
        query = whole_polls(stream_parquet(spark, inbox, TRADES), "2 days").writeStream.outputMode("update").foreachBatch(
            lambda batch, n: batch.write.mode("overwrite").parquet(f"{scratch}/out/batch_id={n}"))
        await_done(query.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    assert sorted(r.poll_id for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2, 3, 5]
