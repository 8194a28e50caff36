"""Plan shape: no Python row-at-a-time UDF, no window or exchange that puts a whole table in one
task except where a limit is the feature, and scans read only the columns a job needs."""

import os

import pytest

from tickstack.plans import bars, messages, quotes, ticks

BATCH_JOBS = {
    "dedup_bars": bars.dedup_bars, "bar_returns": bars.bar_returns, "weekly_ranking": bars.weekly_ranking,
    "weekly_ranking_universe": bars.weekly_ranking_universe, "weekly_ranking_backfill": bars.weekly_ranking_backfill,
    "universe_bars": bars.universe_bars, "row_counts": bars.row_counts, "ticker_counts": bars.ticker_counts,
    "bulk_index_lines": bars.bulk_index_lines, "ranking_documents": bars.ranking_documents,
    "quotes_in_range": quotes.quotes_in_range, "scale_daily_quotes": quotes.scale_daily_quotes,
    "publish_daily_bars": quotes.publish_daily_bars, "ranking_from_quotes": quotes.ranking_from_quotes,
    "first_tick_per_minute": ticks.first_tick_per_minute, "prev_price_change": ticks.prev_price_change,
    "minute_ticks": ticks.minute_ticks, "trade_session_flags": ticks.trade_session_flags,
    "last_week_bounds": ticks.last_week_bounds, "publish_minute_ticks": ticks.publish_minute_ticks,
    "realtime_from_trades": ticks.realtime_from_trades, "flatten_bar_messages": messages.flatten_bar_messages,
    "flatten_tick_messages": messages.flatten_tick_messages, "message_payload_audit": messages.message_payload_audit,
    "latest_bar_snapshot": messages.latest_bar_snapshot, "latest_tick_snapshot": messages.latest_tick_snapshot,
    "ranking_from_topic": messages.ranking_from_topic,
}


# A global count merges one partial count per task in a single task, which is expected.
GLOBAL_AGGREGATES = {"row_counts"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_udf_and_no_single_partition(spark, data_root, name):
    plan = plan_of(BATCH_JOBS[name](spark, os.path.join(data_root, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} runs Python: {node}"
    if name not in GLOBAL_AGGREGATES:
        assert "SinglePartition" not in plan, f"{name} moves everything into one task"


@pytest.mark.parametrize("name,table,columns", [
    ("trade_session_flags", "trades", {"seq", "trade_date", "time"}),
    ("prev_price_change", "trades", {"seq", "poll_id", "ticker", "trade_date", "price"}),
    ("last_week_bounds", "trades", {"trade_date"}),
])
def test_scans_read_only_needed_columns(spark, data_root, name, table, columns):
    df = BATCH_JOBS[name](spark, os.path.join(data_root, "sf0.01"))
    plan = plan_of(df)
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    read = {f.split(":", 1)[0] for f in schema.split(",")}
    assert read == columns, f"{name} reads {read}"


def test_universe_filter_is_a_broadcast_semi_join(spark, data_root):
    plan = plan_of(bars.universe_bars(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


@pytest.mark.parametrize("name", ["weekly_ranking", "quotes_in_range", "publish_daily_bars"])
def test_week_filter_reaches_the_scan(spark, data_root, name):
    plan = plan_of(BATCH_JOBS[name](spark, os.path.join(data_root, "sf0.01")))
    assert "GreaterThanOrEqual(time,2024-02-26)" in plan and "LessThan(time,2024-03-03)" in plan
