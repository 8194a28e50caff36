"""Index level, missing bars, price patterns and trade sizes against plain-Python versions."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tickstack.plans import calendar, trades
from tickstack.schemas import MEMBERSHIP
from tickstack.sources.tables import read_table

MONDAY = dt.date(2024, 1, 8)
BARS = "ticker string, date_only date, close double"


def day(n):
    return MONDAY + dt.timedelta(days=n)


def member(ticker, first, last):
    return (ticker, "X", day(first), None if last is None else day(last))


def plain_index(bars, periods):
    days, price, level, out = sorted({d for _, d, _ in bars}), {}, 100.0, []
    for today in days:
        now = price | {t: c for t, d, c in bars if d == today}
        members = {t for t, _, a, b in periods if a <= today and (b is None or today <= b)} & set(price)
        moves = [now[t] - price[t] for t in members]
        mean = sum((now[t] / price[t] - 1) * 100 for t in members) / len(members) if members else None
        level *= 1 + (mean or 0) / 100
        out.append((today, len(members), sum(m > 0.01 for m in moves), sum(m < -0.01 for m in moves), mean, level))
        price = now
    return out


def test_index_level(spark):
    rng = random.Random(4)
    bars = [(t, day(n), round(rng.uniform(5, 20), 2)) for t in "ABCDE" for n in range(30) if rng.random() < 0.7]
    periods = [member("A", -9, None), member("B", 3, 12), member("B", 10, 20), member("C", 0, 5), member("C", 9, None), member("Z", 0, None)]
    got = calendar.index_level(spark.createDataFrame(bars, BARS), spark.createDataFrame(periods, MEMBERSHIP))
    assert got.columns == ["date_only", "members", "advancers", "decliners", "mean_return_pct", "level"]
    assert_same_rows(got.collect(), plain_index(bars, periods), "index")


def test_gaps_skip_holidays_and_weekends(spark):
    everyone = "ABCD"
    traded = {t: {0, 1, 2, 3, 4, 7, 8, 10, 11} for t in everyone}  # day 9 is a holiday
    traded["A"] -= {3, 4, 7, 11}
    traded["B"] |= {5}  # one symbol on a Saturday makes no trading day
    traded["C"] -= {8, 10}
    bars = [(t, day(n)) for t, own in traded.items() for n in own] * 2 + [(None, day(0)), ("A", None)]
    periods = [member("A", 0, 10), member("A", 2, 7), member("C", 0, 8), member("E", 10, None)]
    got = calendar.gaps(spark.createDataFrame(bars, "ticker string, date_only date"), spark.createDataFrame(periods, MEMBERSHIP))
    assert_same_rows(got.collect(), [("A", day(3), day(7), 3), ("C", day(8), day(8), 1), ("E", day(10), day(11), 2)], "gaps")


def plain_matches(moves, pattern):
    at, found = 0, []
    while at < len(moves):
        to, ends = at, []
        for kind, least in pattern:
            first = to
            while to < len(moves) and moves[to] == kind:
                to += 1
            if to - first < least:
                break
            ends.append(to - 1)
        if len(ends) == len(pattern):
            found.append((at, ends))
            at = to
        else:
            at += 1
    return found


@pytest.mark.parametrize("pattern", [calendar.DOUBLE_BOTTOM, (("rise", 1), ("flat", 1), ("fall", 2)), (("fall", 3),)])
def test_patterns_are_leftmost_and_share_no_move(spark, pattern):
    rng, bars, want = random.Random(9), [], []
    for ticker in map(str, range(25)):
        days = sorted(rng.sample(range(400), 120))
        moves = [move for _ in days for move in [rng.choice(("fall", "fall", "rise", "rise", "flat"))] * rng.choice((1, 2, 3))][: len(days) - 1]
        closes = [50.0]
        for move in moves:
            closes.append(closes[-1] + {"fall": -0.5, "rise": 0.5, "flat": rng.choice((0.0, 0.005))}[move])
        bars += [(ticker, day(n), c) for n, c in zip(days, closes)]
        want += [(ticker, day(days[at + 1]), [day(days[k + 1]) for k in ends]) for at, ends in plain_matches(moves, pattern)]
    got = calendar.find_patterns(spark.createDataFrame(bars, BARS).repartition(5), pattern).collect()
    assert len(want) > 5
    assert_same_rows(got, want, "matches")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("by", ["month", "week"])
def test_trade_sizes_stay_within_their_error(spark, data_root, name, by):
    data_dir = os.path.join(data_root, name)
    data_dir = data_dir if os.path.isdir(data_dir) else os.path.join(os.path.dirname(data_root.rstrip("/")), name)
    landed = read_table(spark, data_dir, "trades")
    start = F.trunc("trade_date", by).alias("start")
    sizes = defaultdict(list)
    for r in trades.known_trades_of(landed).dropna(subset=["volume"]).select("ticker", start, "volume").collect():
        sizes[r.ticker, r.start].append(r.volume)
    summaries = trades.daily_sizes(landed.union(landed.withColumn("seq", F.col("seq") + 10**9)))  # each poll landed twice
    got = {(r.ticker, r.start): r for r in trades.size_profile(summaries, "ticker", start).collect()}
    assert got.keys() == sizes.keys()
    for key, own in sizes.items():
        assert got[key].trades == len(own)
        for p in (50, 90, 99):
            v = got[key][f"volume_p{p}"]
            assert v in own
            assert sum(x < v for x in own) <= math.ceil((p / 100 + 0.01) * len(own)) and sum(x <= v for x in own) >= (p / 100 - 0.01) * len(own)
