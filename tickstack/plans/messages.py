"""Jobs over message topics: flattening, payload audit, snapshots and the topic-fed ranking.
``partitions`` deals a topic kept in few files out to more tasks before its payloads are parsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.functions.times import format_tick_time, to_exchange_time
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.operators.messages import flatten_messages, payload_audit, tag_ticker, with_records
from tickstack.operators.partitioning import spread
from tickstack.plans.bars import rank_last_week
from tickstack.plans.defaults import AS_OF
from tickstack.schemas import BAR_RECORD, TICK_RECORD
from tickstack.sinks.snapshot import latest_snapshot, write_snapshot
from tickstack.sources.tables import read_table


def flatten_bar_messages(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Every daily-bar message as typed bar records keyed by message position."""
    return flatten_messages(spread(read_table(spark, data_dir, "bar_messages"), partitions), BAR_RECORD, with_position=True)


def flatten_tick_messages(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Every minute-tick message as typed tick records keyed by message position."""
    return flatten_messages(spread(read_table(spark, data_dir, "tick_messages"), partitions), TICK_RECORD, with_position=True)


def message_payload_audit(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Per message of both topics: records yielded, all-null records, and validity."""
    bars = payload_audit(spread(read_table(spark, data_dir, "bar_messages"), partitions), BAR_RECORD, "bar_messages")
    ticks = payload_audit(spread(read_table(spark, data_dir, "tick_messages"), partitions), TICK_RECORD, "tick_messages")
    return bars.unionByName(ticks)


def quarantine(messages: DataFrame, audit: DataFrame) -> DataFrame:
    """The messages whose payload yields no record, for setting aside."""
    bad = audit.filter(~audit["valid"]).select("partition", "offset")
    return messages.join(bad, ["partition", "offset"], "left_semi")


def latest_bar_snapshot(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Each symbol's latest daily-bar message as a snapshot of its records."""
    return latest_snapshot(spread(read_table(spark, data_dir, "bar_messages"), partitions), BAR_RECORD)


def latest_tick_snapshot(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Each symbol's latest minute-tick message as a snapshot of its records."""
    return latest_snapshot(spread(read_table(spark, data_dir, "tick_messages"), partitions), TICK_RECORD)


def ranking_from_topic(spark: SparkSession, data_dir: str, as_of: str = AS_OF, market: Market = DEFAULT_MARKET) -> DataFrame:
    """End to end over the daily topic: flatten every bar message into archive rows and rank
    last week's deduplicated bars per day."""
    rows = flatten_messages(read_table(spark, data_dir, "bar_messages"), BAR_RECORD)
    return rank_last_week(rows, as_of, market)


def seconds_of_day(time: Column) -> Column:
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def feed_delay_of(messages: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Per symbol and exchange date of arrival: the ``ticks`` delivered, how many of them were stamped ``ahead`` of
    their arrival, and the median and longest delay of the others in seconds.

    A tick that several messages deliver counts once, by its first arrival.  The symbol is the message's key, so
    records without one count as well; records whose time cannot be read do not."""
    records = (
        with_records(messages, TICK_RECORD).transform(tag_ticker)
        .select("ticker", to_exchange_time("timestamp", market).alias("arrival"), F.explode_outer("records").alias("record"))
        .select("ticker", "arrival", F.col("record.id").alias("id"), format_tick_time("record.time").alias("time"))
        .filter(F.col("time").isNotNull())
    )
    first = (
        records.groupBy("ticker", F.to_date("arrival").alias("arrival_date"), "id", "time")
        .agg(F.min("arrival").alias("arrival"))
        .withColumn("delay", seconds_of_day(F.col("arrival")) - seconds_of_day(F.to_timestamp_ntz("time", F.lit("HH:mm:ss"))))
    )
    behind = F.when(F.col("delay") >= 0, F.col("delay"))
    return first.groupBy("ticker", "arrival_date").agg(
        F.count("*").alias("ticks"), F.count_if(F.col("delay") < 0).alias("ahead"),
        F.percentile(behind, 0.5).alias("median_delay"), F.max(behind).alias("longest_delay"),
    )


def tick_feed_delay(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """How far the intraday topic lags behind trading, per symbol and day."""
    return feed_delay_of(read_table(spark, data_dir, "tick_messages"), market)


def run_payload_audit(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    """Audits both topics and sets aside the messages whose payload yields no record, one
    parquet folder per topic under ``quarantine_path``; returns the audit."""
    audit = message_payload_audit(spark, data_dir).persist()
    for table in ("bar_messages", "tick_messages"):
        bad = quarantine(read_table(spark, data_dir, table), audit.filter(audit["source"] == table))
        bad.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/{table}")
    return audit


def run_snapshots(spark: SparkSession, data_dir: str, snapshot_root: str) -> None:
    """Replaces the stored per-symbol snapshots of both topics under ``snapshot_root``
    (``bar_messages`` and ``tick_messages`` folders), as every run must."""
    root = snapshot_root.rstrip("/")
    write_snapshot(latest_bar_snapshot(spark, data_dir), f"{root}/bar_messages")
    write_snapshot(latest_tick_snapshot(spark, data_dir), f"{root}/tick_messages")
