"""The ticks that the intraday topic has delivered, kept as a small table, and the reports made from it.

Messages overlap, repeat and come late.  Each micro-batch is reduced to one row for each symbol and second:
when the tick first arrived and its last price.  Such rows merge in any order, so a message delivered twice,
a late one or a restart changes nothing that they would not have changed anyway.  Reports read the merged
rows:

* ``tick_delivery_audit``  which published ticks were delivered, late or lost
* ``trading_halts``        bursts of trading and how long a symbol stood still after each
* ``tick_candles``         five-minute price candles
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstack.functions.times import local_date, local_micros, session_minute
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.plans.ticks import realtime_rows
from tickstack.schemas import DT, TS, D, I, L, S, struct
from tickstack.sources.tables import stream_table
from tickstack.streaming.common import await_done, read_resolved, table_sink, with_trigger
from tickstack.workspace import run_dir

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
#: A tick that arrives later than this after its publication is late, and after a day it is lost.
LATE = dt.timedelta(minutes=5)
#: Seconds without a trade that end a burst.
PAUSE = 600
CANDLE_SECONDS = 300

TICKS = struct(("ticker", S), ("event_time", TS), ("first_seen", TS),
               ("last", struct(("kafka_ts", TS), ("partition", I), ("offset", L), ("pos", I), ("price", D))))
PUBLISHED = struct(("ticker", S), ("trade_date", DT), ("total_minutes", I), ("published_at", TS))


def delivered_ticks(messages: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """One row (``TICKS``) for each symbol and event time in tick ``messages``.  A record that arrived after
    midnight got the next day's date; it lies in its own future and is put back by a day."""
    rows = realtime_rows(messages, market, with_position=True).dropna(subset=["ticker", "event_time"])
    early = F.col("event_time") > F.col("kafka_ts") + HOUR
    priced = F.when(F.col("price").isNotNull(), F.struct("kafka_ts", "partition", "offset", "pos", "price"))
    return merged_ticks(rows.select("ticker", F.when(early, F.col("event_time") - DAY).otherwise(F.col("event_time")).alias("event_time"),
                                    F.col("kafka_ts").alias("first_seen"), priced.alias("last")))


def merged_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy("ticker", "event_time").agg(F.min("first_seen").alias("first_seen"), F.max("last").alias("last"))


def published_ticks(trades: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """One row (``PUBLISHED``) for each symbol, date and minute that has a trade, with its earliest arrival."""
    minutes = trades.select("ticker", "trade_date", session_minute("time", market).alias("total_minutes"), F.col("fetched_at").alias("published_at"))
    return merged_published(minutes.dropna(subset=["total_minutes"]))


def merged_published(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy("ticker", "trade_date", "total_minutes").agg(F.min("published_at").alias("published_at"))


def start_store(rows: DataFrame, reduce: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, trigger: str | None = "1 minute") -> StreamingQuery:
    """Keeps what ``reduce`` makes of every micro-batch of ``rows`` under ``path``."""
    store = table_sink(path)
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: store(reduce(batch), batch_id))
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    return read_resolved(spark, path, TICKS, merged_ticks)


def read_published_ticks(spark: SparkSession, path: str) -> DataFrame:
    return read_resolved(spark, path, PUBLISHED, merged_published)


def delivery_audit(published: DataFrame, ticks: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Every published tick with the earliest arrival of a delivered one of the same minute, and its status."""
    minute = F.floor(local_micros("event_time", market.exchange_tz) / 60_000_000) % 1440 - market.open_minute
    arrived = ticks.groupBy(F.col("ticker").alias("_ticker"), local_date("event_time", market.exchange_tz).alias("_date"),
                            minute.cast("int").alias("_minute")).agg(F.min("first_seen").alias("arrived"))
    same = (F.col("ticker") == F.col("_ticker")) & (F.col("trade_date") == F.col("_date")) & (F.col("total_minutes") == F.col("_minute"))
    delivered = F.when(F.col("arrived") <= F.col("published_at") + DAY, F.col("arrived"))
    status = F.when(F.col("delivered_at").isNull(), "lost").when(F.col("delivered_at") > F.col("published_at") + LATE, "late").otherwise("delivered")
    return (published.join(arrived, same, "left").withColumn("delivered_at", delivered)
            .select(*PUBLISHED.fieldNames(), "delivered_at", status.alias("status")))


def halts(ticks: DataFrame, pause: int = PAUSE, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Bursts of trading, no two neighbouring ticks of which are more than ``pause`` seconds apart, and the seconds
    to the symbol's next burst of the same day.  A window holds one symbol, which has a row a second at most."""
    own = Window.partitionBy("ticker").orderBy("event_time")
    apart = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(own)) > pause * 1_000_000
    numbered = ticks.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_burst", F.sum("_new").over(own))
    bursts = numbered.groupBy("ticker", "_burst").agg(
        F.min("event_time").alias("burst_start"), F.max("event_time").alias("burst_end"), F.count(F.lit(1)).alias("ticks"))
    following = F.lead("burst_start").over(Window.partitionBy("ticker").orderBy("burst_start"))
    day = lambda ts: local_date(ts, market.exchange_tz)
    return bursts.withColumn("_next", following).select(
        "ticker", "burst_start", "burst_end", "ticks",
        F.when(day("_next") == day("burst_end"), F.unix_seconds("_next") - F.unix_seconds("burst_end")).alias("halt_seconds"))


def candles(ticks: DataFrame, seconds: int = CANDLE_SECONDS) -> DataFrame:
    """Opening, highest, lowest and closing price of every symbol and span of ``seconds`` with a priced tick."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / seconds) * seconds)
    price = F.col("last.price")
    return ticks.where("last is not null").groupBy("ticker", start.alias("candle_start")).agg(
        F.min_by(price, "event_time").alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.max_by(price, "event_time").alias("close"), F.count(F.lit(1)).alias("ticks"))


def _ticks_of_topic(spark: SparkSession, data_dir: str, run: str, market: Market) -> DataFrame:
    messages = stream_table(spark, data_dir, "tick_messages")
    await_done(start_store(messages, lambda batch: delivered_ticks(batch, market), f"{run}/ticks", f"{run}/ticks_checkpoint", None))
    return read_ticks(spark, f"{run}/ticks")


def tick_delivery_audit(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Streams landed trades and the intraday topic until caught up and accounts for every published tick."""
    run = run_dir(spark, "tick_delivery_audit")
    trades = stream_table(spark, data_dir, "trades")
    await_done(start_store(trades, lambda batch: published_ticks(batch, market), f"{run}/published", f"{run}/published_checkpoint", None))
    return delivery_audit(read_published_ticks(spark, f"{run}/published"), _ticks_of_topic(spark, data_dir, run, market), market)


def trading_halts(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Streams the intraday topic until caught up and lists each symbol's bursts of trading."""
    return halts(_ticks_of_topic(spark, data_dir, run_dir(spark, "trading_halts"), market), market=market)


def tick_candles(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Streams the intraday topic until caught up and rolls its ticks up into five-minute candles."""
    return candles(_ticks_of_topic(spark, data_dir, run_dir(spark, "tick_candles"), market))
