"""Jobs give the same instants and dates whatever the session time zone is, because the caller
owns the session and may not run it in UTC."""

import os

import pytest

from helpers import assert_same_rows
from tickstack.plans import bars, messages, quotes, ticks

JOBS = [bars.weekly_ranking, bars.bar_returns, quotes.scale_daily_quotes, quotes.quotes_in_range,
        ticks.trade_session_flags, ticks.realtime_from_trades, messages.ranking_from_topic]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_same_result_in_any_session_zone(spark, data_root, job):
    d = os.path.join(data_root, "sf0.01")
    want = job(spark, d).collect()
    try:
        for zone in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_same_rows(job(spark, d).collect(), want, f"{job.__name__} in {zone}")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
