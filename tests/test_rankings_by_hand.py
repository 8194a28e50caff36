"""Rankings, indicators and trade averages on rows made up for the tests, worked out by hand or in plain Python."""

import datetime as dt
import statistics

import pytest

from tickstack.operators.messages import flatten_messages
from tickstack.plans import bars, trades
from tickstack.schemas import ARCHIVE, MEMBERSHIP, MESSAGE, TICK_RECORD, TRADES

AT = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def folder(spark, path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def bar(ticker, day, close, start=100.0):
    return (ticker, f"{day} 00:00:00", start, start, start, close, 1, AT)


def test_backfill_trend_and_members(spark, scratch):
    rows = [bar("AAA", "2024-01-01", 110.0), bar("BBB", "2024-01-01", 105.0), bar("CCC", "2024-01-01", 101.0),
            bar("AAA", "2024-01-08", 101.0), bar("BBB", "2024-01-08", 105.0), bar("CCC", "2024-01-22", 105.0), bar(None, "2024-01-01", 120.0),
            bar("AAA", "2024-01-07", 150.0)]
    periods = [("AAA", "I", dt.date(2024, 1, 2), None), ("BBB", "I", dt.date(2023, 1, 1), dt.date(2024, 1, 1)),
               ("CCC", "I", dt.date(2023, 1, 1), None), ("CCC", "J", dt.date(2023, 1, 1), None)]
    d = folder(spark, scratch, bar_archive=(rows + rows, ARCHIVE), index_membership=(periods, MEMBERSHIP))
    trend = {(r.ticker, r.week_start.isoformat()): (r.bars, r.avg_rank, r.week_rank, r.prev_week_rank, r.rank_change)
             for r in bars.weekly_ranking_trend(spark, d).collect()}
    assert trend == {("AAA", "2024-01-01"): (1, 2.0, 1, None, None), ("BBB", "2024-01-01"): (1, 3.0, 2, None, None),
                     ("CCC", "2024-01-01"): (1, 4.0, 3, None, None), ("BBB", "2024-01-08"): (1, 1.0, 1, 2, 1),
                     ("AAA", "2024-01-08"): (1, 2.0, 2, 1, -1), ("CCC", "2024-01-22"): (1, 1.0, 1, None, None)}
    members = {(r.ticker, r.time[:10]): r.rank_in_day for r in bars.weekly_ranking_backfill_members(spark, d).collect()}
    assert members == {("BBB", "2024-01-01"): 1, ("CCC", "2024-01-01"): 2, ("AAA", "2024-01-08"): 1, ("CCC", "2024-01-22"): 1}
    # Every week of the backfill is that week's own ranking.
    whole = bars.weekly_ranking_backfill(spark, d)
    for monday in ("2024-01-01", "2024-01-08", "2024-01-22"):
        week = whole.filter(whole["week_start"] == monday).drop("week_start")
        after = (dt.date.fromisoformat(monday) + dt.timedelta(9)).isoformat()
        assert sorted(map(str, week.collect())) == sorted(map(str, bars.weekly_ranking(spark, d, after).collect()))
    assert {r.stage: r.rows for r in bars.row_counts(spark, d, "2024-01-10").collect()} == {"raw": 16, "clean": 4}
    assert "Join" not in bars.ticker_counts(spark, d)._jdf.queryExecution().executedPlan().toString()


def test_indicators(spark, scratch):
    closes = [100.0 + (7 * k) % 13 for k in range(45)] + [0.0, 5.0]
    days = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(len(closes))]
    d = folder(spark, scratch, bar_archive=([bar("AAA", day, c) for day, c in zip(days, closes)], ARCHIVE))
    got = {r.date_only: r for r in bars.bar_indicators(spark, d).collect()}
    returns = [None] + [(b - a) / a * 100 if a else None for a, b in zip(closes, closes[1:])]
    for k, day in enumerate(days):
        r = got[day]
        assert r.prev_close == (closes[k - 1] if k else None)
        assert r.return_pct == (returns[k] if returns[k] is None else pytest.approx(returns[k]))
        for n, value in ((5, r.ma_5), (20, r.ma_20)):
            assert value == (pytest.approx(statistics.mean(closes[k + 1 - n : k + 1])) if k + 1 >= n else None)
        last = returns[max(0, k - 19) : k + 1]
        assert r.volatility_20 == (pytest.approx(statistics.stdev(last)) if len(last) == 20 and None not in last else None)
        assert r.drawdown_pct == pytest.approx((closes[k] - max(closes[: k + 1])) / max(closes[: k + 1]) * 100)


def test_session_averages_and_known_prices(spark, scratch):
    day, sunday = dt.date(2024, 1, 10), dt.date(2024, 1, 14)
    rows = [(1, "t1", day, "09:15:00", None, 10), (2, "t1", day, "09:20:00", 10.0, None), (3, "t1", day, "09:15:00", 99.0, 99),
            (4, "t2", day, "11:30:59", 20.0, 30), (5, "t3", day, "13:00:00", 5.0, 0), (6, "t4", day, "12:00:00", 5.0, 7),
            (7, "t5", day, "14:00:00", None, 7), (8, "t6", sunday, "10:00:00", 5.0, 7), (9, "t7", day, "10:00:00\n", 5.0, 7)]
    table = [(seq, 1, "AAA", d, time, price, volume, "Buy", i, AT) for seq, i, d, time, price, volume in rows]
    d = folder(spark, scratch, trades=(table, TRADES))
    got = {r.session: (r.trades, r.volume, r.vwap) for r in trades.session_vwap(spark, d).collect()}
    assert got == {"morning": (2, 40, 17500.0), "afternoon": (1, 0, None)}
    first = next(r for r in trades.trade_bars(spark, d).collect() if r.trade_date == day)
    assert (first.open, first.volume, first.trades) == (10000.0, 61, 6)


@pytest.mark.parametrize("payload,tickers", [
    ("[{'ticker':'A'}]", []), ("NaN", []), ('[{"ticker":"A"}] junk', []), ('[{"ticker":"A"}][{"ticker":"B"}]', []), ('[{"ticker":"A"}]]', []),
    ("", []), (' [{"ticker":"A"}] ', ["A"]), ('{"ticker":"A"}', ["A"]), ("[null]", [None]), ('[{"ticker":{"a":1}},{"ticker":"B"}]', [None, "B"]),
    ('[{"ticker":[1]}]', [None]), ('[{"ticker":true}]', [None]), ('[{"ticker":"true"},{"ticker":"[x"}]', ["true", "[x"]), ('[{"ticker":7}]', ["7"]),
])
def test_payloads_that_are_no_plain_json(spark, payload, tickers):
    message = spark.createDataFrame([(b"A", payload.encode(), "t", 0, 1, AT, 0)], MESSAGE)
    assert [r.ticker for r in flatten_messages(message, TICK_RECORD).collect()] == tickers


@pytest.mark.parametrize("price,want", [('"NaN"', None), ('"Infinity"', None), ('"x"', None), ("1.5", 1.5)])
def test_prices_that_are_no_numbers(spark, price, want):
    message = spark.createDataFrame([(b"A", f'[{{"ticker":"A","price":{price}}}]'.encode(), "t", 0, 1, AT, 0)], MESSAGE)
    assert [(r.ticker, r.price) for r in flatten_messages(message, TICK_RECORD).collect()] == [("A", want)]


def test_reconciliation(spark, scratch):
    from tickstack.plans.quotes import archive_reconciliation
    from tickstack.schemas import DAILY_QUOTES

    quote = lambda ticker, time, close, fetch=1: (fetch, ticker, time, 1.0, 1.0, 1.0, close, 5, AT)
    quotes = [quote("AAA", "2024-01-02", 1.5), quote("AAA", "2024-01-03 00:00:00", 1.5), quote("AAA", "2024-01-03", 1.7, 2), quote("AAA", "2024-01-04", 2.0),
              quote("AAA", None, 2.0), quote(None, "2024-01-02", 2.0), quote("BBB", "2024-01-02", None)]
    old = lambda ticker, time, close: (ticker, time, 1000.0, 1000.0, 1000.0, close, 5, AT)
    archive = [old("AAA", "2024-01-02 00:00:00", 1500.001), old("AAA", "2024-01-03 00:00:00", 1500.0), old("CCC", "2024-01-02", 1.0), old("CCC", "not a time", 1.0),
               old("BBB", "2024-01-02", None)]
    d = folder(spark, scratch, daily_quotes=(quotes, DAILY_QUOTES), bar_archive=(archive, ARCHIVE))
    got = {(r.ticker, r.bar_date.day): (r.status, r.quote_close, r.archive_close) for r in archive_reconciliation(spark, d, f"{scratch}/topic").collect()}
    assert got == {("AAA", 2): ("same", 1500.0, 1500.001), ("AAA", 3): ("changed", 1700.0, 1500.0), ("AAA", 4): ("missing", 2000.0, None),
                   ("BBB", 2): ("same", None, None), ("CCC", 2): ("extra", None, 1.0)}
    sent = spark.read.parquet(f"{scratch}/topic").collect()
    assert [bytes(r.key) for r in sent] == [b"AAA"] and b"2024-01-04" in bytes(sent[0].value)


def test_archive_continuation(spark, data_root):
    from tickstack.streaming.archive import archive_bars, archive_continuation

    d = f"{data_root}/sf0.001"
    text = lambda df: sorted(map(str, df.collect()))
    assert text(archive_continuation(spark, d)) == text(archive_bars(spark, d).unionByName(bars.load_archive(spark, d)))
