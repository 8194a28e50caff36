"""Publishers and sinks: message payloads read back equal to the records they pack, the weekly
publisher against a plain-Python version, documents, ids and the bulk writer."""

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from helpers import parsed_json
from tickstack.plans import bars, index, quotes, ticks
from tickstack.schemas import RANKING_COLUMNS, TICK_MESSAGE_FIELDS
from tickstack.sinks.index import BulkIndexWriter, FolderTransport, index_actions, read_requests


def sf(data_root, folder="sf0.01"):
    path = os.path.join(data_root, folder)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_root.rstrip("/")), folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_minute_tick_messages_round_trip(spark, data_root, folder):
    d = sf(data_root, folder)
    msgs = ticks.publish_minute_ticks(spark, d).collect()
    rows = ticks.minute_ticks(spark, d).collect()
    by_poll = {}
    for r in sorted(rows, key=lambda r: r.seq):
        by_poll.setdefault(r.poll_id, []).append({f: r[f] for f in TICK_MESSAGE_FIELDS})
    assert len(msgs) == len(by_poll)
    for m in msgs:
        payload = parsed_json(m.value)
        assert payload == by_poll[m.poll_id]
        assert bytes(m.key).decode() == payload[0]["ticker"]
        assert list(payload[0]) == list(TICK_MESSAGE_FIELDS)


def _half_up(x, places):
    if x is None or pd.isna(x):
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _quote_date(t):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(t, fmt)
        except (TypeError, ValueError):
            pass
    return None


def weekly_bars_by_hand(data_dir):
    q = pd.read_parquet(os.path.join(data_dir, "daily_quotes.parquet"))
    members = set(pd.read_parquet(os.path.join(data_dir, "universe.parquet")).ticker)
    q = q[q.ticker.isin(members)].copy()
    q["wall"] = q.time.map(_quote_date)
    q = q[q.wall.notna()]
    q = q[(q.wall >= dt.datetime(2024, 2, 26)) & (q.wall < dt.datetime(2024, 3, 3))]
    q["day"] = q.wall.map(lambda w: w.date())
    order = ["fetched_at", "fetch_id", "close", "open", "high", "low", "volume"]
    q = q.sort_values(order, na_position="first").groupby(["ticker", "day"]).tail(1)
    out = {}
    for r in q.sort_values("wall").itertuples():
        out.setdefault(r.ticker, []).append({
            "time": r.wall.strftime("%Y-%m-%d %H:%M:%S"),
            "open": _half_up(r.open * 1000, 4), "high": _half_up(r.high * 1000, 4),
            "low": _half_up(r.low * 1000, 4), "close": _half_up(r.close * 1000, 4),
            "volume": None if pd.isna(r.volume) else int(r.volume), "ticker": r.ticker,
        })
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_bar_messages_match_plain_python(spark, data_root, folder):
    d = sf(data_root, folder)
    got = {bytes(m.key).decode(): parsed_json(m.value) for m in quotes.publish_daily_bars(spark, d).collect()}
    want = weekly_bars_by_hand(d)
    assert set(got) == set(want)
    for t in want:
        assert len(got[t]) == len(want[t])
        for g, w in zip(got[t], want[t]):
            assert g.keys() == w.keys()
            for k in w:
                if isinstance(w[k], float):
                    assert g[k] == pytest.approx(w[k], rel=1e-12)
                else:
                    assert g[k] == w[k]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranking_from_quotes_ranks_published_bars(spark, data_root, folder):
    d = sf(data_root, folder)
    out = quotes.ranking_from_quotes(spark, d).collect()
    want = weekly_bars_by_hand(d)
    assert len(out) == sum(len(v) for v in want.values())
    days = {}
    for r in out:
        days.setdefault(r.date_only, []).append(r)
        assert r.kafka_ts is not None
        pct = None if not r.open or r.close is None else _half_up((r.close - r.open) / r.open * 100, 2)
        assert r.daily_pct_change == pct
    for rows in days.values():
        for r in rows:
            better = sum(1 for o in rows if o.daily_pct_change is not None and (r.daily_pct_change is None or o.daily_pct_change > r.daily_pct_change))
            assert r.rank_in_day == better + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bulk_lines_are_the_ranking(spark, data_root, folder):
    d = sf(data_root, folder)
    ranking = {(r.ticker, r.time): r for r in bars.weekly_ranking(spark, d).collect()}
    lines = bars.bulk_index_lines(spark, d).collect()
    assert len(lines) == len(ranking)
    for line in lines:
        assert json.loads(line.action) == {"index": {"_index": "stock_historical"}}
        doc = json.loads(line.document)
        row = ranking[(doc.get("ticker"), doc["time"])]
        for c in RANKING_COLUMNS:
            v = row[c]
            if v is None:
                assert c not in doc
            elif isinstance(v, dt.datetime):
                assert dt.datetime.fromisoformat(doc[c].replace("Z", "+00:00")) == v.replace(microsecond=v.microsecond // 1000 * 1000, tzinfo=dt.timezone.utc)
            elif isinstance(v, dt.date):
                assert doc[c] == v.isoformat()
            else:
                assert doc[c] == v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_ids_are_stable_and_distinct(spark, data_root, folder):
    d = sf(data_root, folder)
    first = {(r.ticker, r.time): r._id for r in bars.ranking_documents(spark, d).collect()}
    second = {(r.ticker, r.time): r._id for r in bars.ranking_documents(spark, d).collect()}
    assert first == second
    assert len(set(first.values())) == len(first)
    assert all(first.values())


def test_ids_depend_only_on_key_and_tell_nulls_apart(spark):
    # Made-up keys, including a null and the text "null".
    df = spark.createDataFrame([("A", "x", 1.0), ("A", "x", 2.0), (None, "x", 1.0), ("null", "x", 1.0), ("A", None, 1.0)], "ticker string, time string, close double")
    ids = [r._id for r in index_actions(df, "i", id_cols=["ticker", "time"]).collect()]
    assert ids[0] == ids[1] and len(set(ids[1:])) == 4


def test_bulk_writer_bounds_requests_and_fails_on_rejects(spark, data_root, scratch):
    d = sf(data_root)
    docs = index_actions(bars.weekly_ranking(spark, d), "stock_historical")
    target = os.path.join(scratch, "index")
    sent = BulkIndexWriter(FolderTransport(target), max_bytes=4000, max_actions=7).write(docs)
    written = read_requests(spark, target).collect()
    assert sent == len(written) == docs.count()
    assert max(r.request_bytes for r in written) <= 4000
    per_request = {}
    for r in written:
        per_request[r.request] = per_request.get(r.request, 0) + 1
    assert max(per_request.values()) <= 7
    assert sorted(r.document for r in written) == sorted(r.document for r in docs.collect())

    # A made-up index response that rejects an item.
    def rejecting(task=""):
        return lambda body: {"errors": True, "items": [{"index": {"status": 400, "error": {"type": "mapper_parsing_exception"}}}]}

    with pytest.raises(Exception, match="rejected"):
        BulkIndexWriter(rejecting).write(docs)


@pytest.mark.parametrize("batch_rows", (1, 3, 100))
def test_requests_are_full_whatever_the_batches(spark, scratch, batch_rows):
    # Made-up documents: 40 bytes a pair of lines, and one that is longer than a request may be.
    rows = [("{}", "x" * (36 if k != 5 else 500)) for k in range(12)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        docs = spark.createDataFrame(rows, "action string, document string").coalesce(1)
        assert BulkIndexWriter(FolderTransport(scratch), max_bytes=125, max_actions=10).write(docs) == 12
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    sizes = [os.path.getsize(os.path.join(scratch, name)) for name in sorted(os.listdir(scratch)) if name.startswith("request")]
    assert sizes == [120, 80, 504, 120, 120]


def test_empty_frame_sends_no_request(spark, scratch):
    calls = os.path.join(scratch, "calls")
    empty = spark.createDataFrame([], "action string, document string")
    BulkIndexWriter(FolderTransport(calls)).write(empty)
    assert not os.path.exists(calls)


def test_index_bulk_writer_job(spark, data_root):
    d = sf(data_root)
    out = index.index_bulk_writer(spark, d)
    counts = {r["index"]: r["count"] for r in out.groupBy("index").count().collect()}
    assert counts["stock_historical"] == bars.weekly_ranking(spark, d).count()
    assert counts["stock_realtime"] == ticks.realtime_rows(spark.read.parquet(os.path.join(d, "tick_messages.parquet"))).count()


def test_folder_transport_retry_replaces_its_requests(scratch):
    target = os.path.join(scratch, "index")
    for _attempt in range(2):
        send = FolderTransport(target)("write-00003")
        send('{"index":{}}\n{"a":1}\n')
        send('{"index":{}}\n{"a":2}\n')
    assert sorted(os.listdir(target)) == ["request-write-00003-000000.ndjson", "request-write-00003-000001.ndjson"]


def test_http_transport_posts_ndjson_bulk_bodies(monkeypatch):
    import io
    import urllib.request

    from tickstack.sinks.index import HttpTransport

    seen = {}

    # A made-up index endpoint and credential; urlopen is replaced, nothing is sent.
    def fake_urlopen(req, timeout):
        seen.update(url=req.full_url, method=req.get_method(), headers=dict(req.header_items()), body=req.data, timeout=timeout)
        return io.BytesIO(b'{"errors": false, "items": [{"index": {"status": 201}}]}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    send = HttpTransport("https://index.example:9200/", headers={"Authorization": "ApiKey made-up"}, timeout=5)("t-00000")
    response = send('{"index":{"_index":"stock_realtime"}}\n{"ticker":"AAA"}\n')
    assert response["errors"] is False
    assert seen["url"] == "https://index.example:9200/_bulk" and seen["method"] == "POST" and seen["timeout"] == 5
    assert seen["headers"]["Content-type"] == "application/x-ndjson" and seen["headers"]["Authorization"] == "ApiKey made-up"
    assert seen["body"].decode().endswith("\n")


def test_kafka_topic_write_asks_for_the_kafka_sink(spark):
    from pyspark.errors import AnalysisException

    from tickstack.sinks.topics import as_messages, write_topic

    messages = as_messages(spark.createDataFrame([(b"AAA", b"[]")], "key binary, value binary"), "topic_stock_realtime")
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        write_topic(messages, topic="topic_stock_realtime", bootstrap_servers="broker:9092")
