"""Laws of the operators: dedup is idempotent, results do not depend on how the input is
partitioned, packing then parsing is the identity, and a hot key is reduced before it is
shuffled."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tickstack.operators.dedup import dedup_bars
from tickstack.operators.messages import flatten_messages
from tickstack.plans import ticks
from tickstack.plans.bars import rank_last_week
from tickstack.schemas import ARCHIVE, BAR_RECORD, TICK_RECORD
from tickstack.plans.quotes import pack_weekly_bars
from tickstack.sources.files import read_parquet


def archive(spark, data_root, folder="odd"):
    path = os.path.join(data_root, folder, "bar_archive.parquet")
    if not os.path.exists(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder, "bar_archive.parquet")
    return read_parquet(spark, path, ARCHIVE)


def test_dedup_is_idempotent(spark, data_root):
    once = dedup_bars(archive(spark, data_root))
    assert_same_rows(dedup_bars(once).collect(), once.collect(), "dedup twice")


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_ranking_ignores_partitioning(spark, data_root, partitions):
    base = rank_last_week(archive(spark, data_root, "sf0.1"), "2024-03-06").collect()
    shuffled = archive(spark, data_root, "sf0.1").repartition(partitions)
    assert_same_rows(rank_last_week(shuffled, "2024-03-06").collect(), base, f"{partitions} partitions")


def test_pack_then_parse_is_identity_for_ticks(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    msgs = ticks.publish_minute_ticks(spark, d).select(
        "key", "value", F.lit(0).alias("partition"), F.col("poll_id").alias("offset"), F.current_timestamp().alias("timestamp")
    )
    back = flatten_messages(msgs, TICK_RECORD).drop("kafka_ts")
    want = ticks.minute_ticks(spark, d).select(*TICK_RECORD.fieldNames())
    assert_same_rows(back.collect(), want.collect(), "ticks round trip")


def test_pack_then_parse_is_identity_for_bars(spark):
    # Made-up bars with nulls, a large volume and numbers Spark writes in exponent form.
    rows = [("AAA", "2024-01-08 00:00:00", 1.5, None, 1.0, 12500000.0, 3000000000),
            ("AAA", "2024-01-09 00:00:00", None, None, None, None, None),
            ("BBB", "2024-01-08 00:00:00", 32300.0, 1e-7, 0.0, -0.5, 0)]
    bars_df = spark.createDataFrame(rows, BAR_RECORD)
    msgs = pack_weekly_bars(bars_df).select("key", "value", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"))
    back = flatten_messages(msgs, BAR_RECORD).drop("kafka_ts")
    assert_same_rows(back.collect(), rows, "bars round trip")


def test_hot_key_is_combined_before_the_shuffle(spark):
    # 200,000 made-up deliveries of one bar key.
    hot = spark.range(0, 200_000, numPartitions=8).select(
        F.lit("HOT").alias("ticker"), F.lit("2024-01-08 00:00:00").alias("time"), F.lit(1.0).alias("open"),
        F.lit(1.0).alias("high"), F.lit(1.0).alias("low"), F.col("id").cast("double").alias("close"),
        F.lit(1).cast("long").alias("volume"), F.timestamp_seconds(F.col("id") % 7).alias("kafka_ts"),
    )
    out = dedup_bars(hot)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    r = out.collect()
    assert len(r) == 1
    assert r[0].close == float(max(i for i in range(200_000) if i % 7 == 6))


@pytest.mark.parametrize("chunk", [1, 5])
def test_price_moves_do_not_depend_on_range_size(spark, data_root, chunk):
    from tickstack.operators import ticks as tk
    from tickstack.schemas import TRADES

    trades = read_parquet(spark, os.path.join(data_root, "sf0.01", "trades.parquet"), TRADES).transform(tk.with_scaled_price)
    one_range = tk.with_prev_price_change(trades, chunk=10**12).select("seq", "prevPriceChange", "_repeat")
    small = tk.with_prev_price_change(trades, chunk=chunk).select("seq", "prevPriceChange", "_repeat")
    assert_same_rows(small.collect(), one_range.collect(), f"chunk {chunk}")
