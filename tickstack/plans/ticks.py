"""Jobs over landed intraday trades: minute ticks, session flags and the tick publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.functions.times import last_week_end, last_week_start, tick_event_time
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.operators import ticks as tk
from tickstack.operators.messages import flatten_messages, pack_records
from tickstack.operators.partitioning import deal_pieces
from tickstack.schemas import REALTIME_COLUMNS, TICK_MESSAGE_FIELDS, TICK_RECORD
from tickstack.sinks.snapshot import latest_snapshot, write_snapshot
from tickstack.sinks.topics import as_messages, header_value, write_topic
from tickstack.sources.tables import read_table


def first_tick_per_minute(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The first trade of each minute within each poll, with its ``total_minutes``."""
    trades = read_table(spark, data_dir, "trades")
    minutes = trades.transform(tk.with_session_minute, market)
    return deal_pieces(minutes, [*tk.POLL, "total_minutes"]).transform(tk.first_per_minute).select(
        *trades.columns, "total_minutes"
    )


def prev_price_change(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Every trade's scaled price and its move against the previous trade of the same poll."""
    trades = read_table(spark, data_dir, "trades")
    return (
        trades.transform(tk.with_scaled_price, market)
        .transform(tk.with_prev_price_change)
        .select("seq", "poll_id", "ticker", "price", "prevPriceChange")
    )


def minute_ticks_of(trades: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    return tk.minute_ticks(trades, tk.POLL, market).select(
        "seq", "poll_id", "trade_date", "ticker", "time", "price", "volume", "match_type", "id",
        "total_minutes", "prevPriceChange", "fetched_at",
    )


def minute_ticks(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The tick records the minute-tick publisher sends, over all symbols, days and polls."""
    return minute_ticks_of(read_table(spark, data_dir, "trades"), market).drop("fetched_at")


def trade_session_flags(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Whether each trade lies inside a continuous trading session."""
    return read_table(spark, data_dir, "trades").transform(tk.with_session_flag, market).select("seq", "in_session")


def last_week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday and Saturday of the previous week for every trading date present."""
    days = read_table(spark, data_dir, "trades").select(F.col("trade_date").alias("as_of")).distinct()
    return days.select("as_of", last_week_start("as_of").alias("week_start"), last_week_end("as_of").alias("week_end"))


def pack_minute_ticks(ticks: DataFrame) -> DataFrame:
    """One message per poll: key = ticker, value = the poll's kept ticks in seq order, and
    ``fetched_at`` the poll's arrival.  After thinning a poll holds at most one tick per minute,
    so each message stays bounded however many trades the poll had."""
    return pack_records(
        ticks, list(tk.POLL), "seq", TICK_MESSAGE_FIELDS, extra={"fetched_at": F.max("fetched_at")}
    )


def publish_ticks_of(trades: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    return pack_minute_ticks(minute_ticks_of(trades, market))


def publish_minute_ticks(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """One minute-tick message per vendor poll of landed trades."""
    return publish_ticks_of(read_table(spark, data_dir, "trades"), market).select("poll_id", "key", "value")


def realtime_rows(messages: DataFrame, market: Market = DEFAULT_MARKET, with_position: bool = False) -> DataFrame:
    """Tick messages flattened into records with ``event_time``: the exchange date of the
    message's arrival joined to the record's time of day, as an instant."""
    rows = flatten_messages(messages, TICK_RECORD, with_position)
    return rows.withColumn("event_time", tick_event_time("kafka_ts", "time", market))


def realtime_from_trades(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """End to end for intraday data: publish minute ticks from landed trades, each poll's
    message stamped with its arrival, then consume them as the real-time job does."""
    messages = publish_ticks_of(read_table(spark, data_dir, "trades"), market).select(
        "key", "value", F.lit(0).alias("partition"), F.col("poll_id").alias("offset"),
        F.col("fetched_at").alias("timestamp"),
    )
    return realtime_rows(messages, market).select(*REALTIME_COLUMNS)


def run_publish_minute_ticks(
    spark: SparkSession,
    data_dir: str,
    snapshot_path: str,
    topic_path: str | None = None,
    bootstrap_servers: str | None = None,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """The minute-tick publisher end to end over landed trades: one message per poll written
    to the intraday topic keyed by symbol (poll id in a header, arrival as timestamp), and the
    per-symbol snapshot of the latest poll's records replaced."""
    packed = publish_ticks_of(read_table(spark, data_dir, "trades"), market)
    messages = as_messages(packed, market.tick_topic, timestamp="fetched_at", headers={"poll_id": "poll_id"}).persist()
    write_topic(messages, topic=market.tick_topic, bootstrap_servers=bootstrap_servers, path=topic_path)
    snapshot = latest_snapshot(
        messages.select("key", "value", "timestamp", F.lit(0).alias("partition"),
                        header_value("poll_id").cast("long").alias("offset")),
        TICK_RECORD,
    )
    write_snapshot(snapshot, snapshot_path)
    return messages
