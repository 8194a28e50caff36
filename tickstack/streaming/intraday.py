"""Today's ranking while the market is open: the latest streamed price of each symbol against its last
archived close.

The stream keeps one row per symbol and day of each micro-batch.  These small rows are resolved when
the ranking is read, so a restart, or a batch that is processed again, gives the same ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickstack.functions.prices import daily_pct_change
from tickstack.functions.times import local_date
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.operators.dedup import dedup_bars, keep_greatest
from tickstack.operators.ranking import rank_desc, with_bar_time
from tickstack.plans.bars import load_archive
from tickstack.plans.ticks import realtime_rows
from tickstack.sources.tables import stream_table
from tickstack.streaming.common import await_done, read_resolved, table_sink, with_trigger
from tickstack.workspace import run_dir

#: A tick's time of day may be ahead of its arrival by so much; beyond that it is from the day before.
AHEAD_MICROS = 3_600_000_000
LATEST_KEY = ("ticker", "trade_date")
LATEST_ORDER = ("event_time", "kafka_ts", "partition", "offset", "pos")
LATEST_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("trade_date", T.DateType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("price", T.DoubleType()), T.StructField("kafka_ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("pos", T.IntegerType())])


def latest_ticks(rows: DataFrame) -> DataFrame:
    """The last tick of every symbol and day."""
    return keep_greatest(rows, LATEST_KEY, LATEST_ORDER)


def dated_ticks(messages: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Priced ticks with their exchange date.  Those that arrived after midnight carry a wrong date and drop."""
    rows = realtime_rows(messages, market, with_position=True).dropna(subset=["ticker", "price", "event_time"])
    rows = rows.filter(F.unix_micros("event_time") - F.unix_micros("kafka_ts") <= AHEAD_MICROS)
    return rows.withColumn("trade_date", local_date("event_time", market.exchange_tz)).select(*LATEST_SCHEMA.fieldNames())


def start_latest_ticks(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = "1 minute",
                       market: Market = DEFAULT_MARKET) -> StreamingQuery:
    """Keeps the last ticks of each micro-batch under ``path``."""
    store = table_sink(path)
    writer = messages.writeStream.foreachBatch(lambda batch, batch_id: store(latest_ticks(dated_ticks(batch, market)), batch_id))
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def with_prev_close(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Adds ``prev_close``: the last known close of the symbol before ``trade_date``, at any distance."""
    closes = dedup_bars(bars).transform(with_bar_time).select("ticker", "date_only", "time", "close").dropna()
    closes = keep_greatest(closes, ["ticker", "date_only"], ["time"]).select("ticker", F.col("date_only").alias("trade_date"), "close")
    # One row per symbol and day on either side, so a symbol's window holds its trading days.
    days = ticks.unionByName(closes, allowMissingColumns=True)
    before = Window.partitionBy("ticker").orderBy(F.unix_date("trade_date")).rangeBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("prev_close", F.last("close", ignorenulls=True).over(before))
            .filter(F.col("event_time").isNotNull()).drop("close"))


def rank_latest(ticks: DataFrame, bars: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Ranks each day's symbols by the change of their latest price against ``prev_close``."""
    moved = with_prev_close(ticks, bars).withColumn("pct_change", daily_pct_change("price", "prev_close", market))
    return rank_desc(moved.select(*LATEST_KEY, "event_time", "price", "prev_close", "pct_change"), ["trade_date"], "pct_change", "rank_in_day")


def intraday_ranking(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Streams the whole tick topic until caught up and ranks every day against the bar archive."""
    run = run_dir(spark, "intraday_ranking")
    await_done(start_latest_ticks(stream_table(spark, data_dir, "tick_messages"), f"{run}/latest", f"{run}/checkpoint", None, market))
    return rank_latest(read_resolved(spark, f"{run}/latest", LATEST_SCHEMA, latest_ticks), load_archive(spark, data_dir), market)
