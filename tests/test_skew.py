"""A poll holding most of all rows is spread over tasks, and results stay exact.  The trades
are made up for the test."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tickstack.operators import ticks as tk


def made_up_trades(spark):
    day = F.lit(dt.date(2024, 1, 10))
    hot = spark.range(0, 300_000, numPartitions=8).select(
        F.col("id").alias("seq"), F.lit(1).cast("long").alias("poll_id"), F.lit("HOT").alias("ticker"),
        day.alias("trade_date"), (F.col("id") % 97).cast("double").alias("price"),
    )
    cold = spark.range(300_000, 400_000, numPartitions=8).select(
        F.col("id").alias("seq"), (2 + F.col("id") % 100).alias("poll_id"), F.lit("COLD").alias("ticker"),
        day.alias("trade_date"), (F.col("id") % 89).cast("double").alias("price"),
    )
    return hot.unionByName(cold)


def rows_per_task(df):
    """Rows of the hot poll per task of the stage that computes the price moves (the moves are
    consumed, so the step is not pruned away)."""
    hot = df.filter("ticker = 'HOT'").select(F.spark_partition_id().alias("task"), "prevPriceChange")
    return [r["n"] for r in hot.groupBy("task").agg(F.count(F.lit(1)).alias("n"), F.sum("prevPriceChange")).collect()]


# As on a large input: the rows are far above the broadcast limit, the small tables below it.
LARGE_INPUT = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
               "spark.sql.autoBroadcastJoinThreshold": "1m", "spark.sql.adaptive.autoBroadcastJoinThreshold": "1m"}


def test_hot_poll_is_spread_over_tasks(spark):
    for k, v in LARGE_INPUT.items():
        spark.conf.set(k, v)
    try:
        trades = made_up_trades(spark)
        moved = tk.with_prev_price_change(trades, chunk=10_000)
        per_task = rows_per_task(moved)
        assert len(per_task) > 1 and max(per_task) < 150_000

        w = Window.partitionBy(*tk.POLL).orderBy("seq")
        plain = trades.withColumn("prevPriceChange", F.coalesce(F.col("price") - F.lag("price").over(w), F.lit(0.0)))
        plain_tasks = rows_per_task(plain)
        assert plain_tasks == [300_000]
        assert_same_rows(moved.select("seq", "prevPriceChange").collect(), plain.select("seq", "prevPriceChange").collect(), "hot poll")
    finally:
        for k in LARGE_INPUT:
            spark.conf.unset(k)


def test_hot_day_is_ranked_without_one_task_holding_it(spark):
    from tickstack.operators.ranking import rank_desc

    settings = LARGE_INPUT
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # 200,000 made-up bars on one day, a few on another; changes repeat, so ranks tie.
        bars = spark.range(0, 200_000, numPartitions=8).select(
            F.format_string("S%06d", "id").alias("ticker"),
            F.when(F.col("id") < 199_990, F.lit(dt.date(2024, 1, 8))).otherwise(F.lit(dt.date(2024, 1, 9))).alias("date_only"),
            F.when(F.col("id") % 1000 == 0, F.lit(None)).otherwise((F.col("id") % 501 - 250) / 100.0).alias("daily_pct_change"),
        ).repartition(8, "ticker")
        ranked = rank_desc(bars, ["date_only"], "daily_pct_change", "rank_in_day")
        hot = ranked.filter(F.col("date_only") == dt.date(2024, 1, 8)).select(F.spark_partition_id().alias("task"), "rank_in_day")
        g = hot.groupBy("task").agg(F.count(F.lit(1)).alias("n"), F.max("rank_in_day"))
        per_task = [r["n"] for r in g.collect()]
        assert len(per_task) > 1 and max(per_task) < 100_000

        w = Window.partitionBy("date_only").orderBy(F.col("daily_pct_change").desc_nulls_last())
        want = bars.withColumn("rank_in_day", F.rank().over(w))
        assert_same_rows(ranked.select("ticker", "rank_in_day").collect(), want.select("ticker", "rank_in_day").collect(), "hot day")
    finally:
        for k in settings:
            spark.conf.unset(k)


def test_copies_of_one_trade_are_combined_before_the_shuffle(spark):
    from tickstack.plans.trades import distinct_trades_of

    # One made-up trade landed by 200,000 overlapping polls, plus a few other trades.
    copies = spark.range(0, 200_000, numPartitions=8).select(
        F.col("id").alias("seq"), F.col("id").alias("poll_id"), F.lit("HOT").alias("ticker"),
        F.lit(dt.date(2024, 1, 10)).alias("trade_date"), F.lit("09:15:01").alias("time"),
        F.lit(25.1).alias("price"), F.lit(100).cast("long").alias("volume"), F.lit("Buy").alias("match_type"),
        F.when(F.col("id") < 199_995, F.lit("T1")).otherwise(F.format_string("T%d", "id")).alias("id"),
        F.timestamp_seconds(F.col("id")).alias("fetched_at"),
    )
    out = distinct_trades_of(copies)
    assert "partial_min" in out._jdf.queryExecution().executedPlan().toString()
    rows = {r.id: r for r in out.collect()}
    assert len(rows) == 6 and rows["T1"].polls == 199_995 and rows["T1"].seq == 0


def made_up_polls(spark):
    """4,000 made-up trades: polls of 100 rows, half of them copies of one trade."""
    i = F.col("id")
    return spark.range(0, 4000, numPartitions=2).select(
        i.alias("seq"), F.floor(i / 100).alias("poll_id"), F.lit("HOT").alias("ticker"), F.lit(dt.date(2024, 1, 10)).alias("trade_date"),
        F.format_string("09:%02d:01", F.floor(i / 10) % 60).alias("time"), F.lit(25.1).alias("price"), i.alias("volume"),
        F.lit("Buy").alias("match_type"), F.when(i % 2 == 0, F.lit("T")).otherwise(F.format_string("T%d", i)).alias("trade"),
        F.timestamp_seconds(i).alias("fetched_at"),
    ).withColumnRenamed("trade", "id")


def scan_stage(df):
    """The steps of a linear plan that run in the tasks reading the input."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange ")[2]


def test_trades_are_not_sorted_by_whole_input_splits(spark, tmp_path):
    from tickstack.plans import ticks, trades

    made_up_polls(spark).write.parquet(f"{tmp_path}/trades.parquet")
    for job in (trades.distinct_trades, trades.trade_bars, ticks.first_tick_per_minute):
        steps = scan_stage(job(spark, str(tmp_path)))
        assert "FileScan" in steps and "Sort" not in steps, job.__name__

    distinct = {r.id: r for r in trades.distinct_trades(spark, str(tmp_path)).collect()}
    assert len(distinct) == 2001 and (distinct["T"].seq, distinct["T"].polls) == (0, 2000)
    firsts = ticks.first_tick_per_minute(spark, str(tmp_path)).collect()
    assert sorted(r.seq for r in firsts) == list(range(0, 4000, 10))


def test_pieces_of_one_large_group_go_to_many_tasks(spark):
    from tickstack.operators.partitioning import deal_pieces

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dealt = deal_pieces(made_up_polls(spark).filter("id = 'T'"), ["ticker", "trade_date", "id"], piece=100)
        per_task = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == 2000 and len(per_task) > 1 and max(per_task) < 2000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
