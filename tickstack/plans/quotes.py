"""Jobs over landed daily quotes: selection, scaling and the weekly bar publisher."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.functions.prices import scale_price
from tickstack.functions.times import format_bar_time, last_week_range, quote_instant, utc_date
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.operators.dedup import BAR_PREFERENCE, keep_greatest
from tickstack.operators.messages import flatten_messages, pack_records
from tickstack.operators.universe import restrict_to_universe
from tickstack.plans.bars import ranked
from tickstack.plans.defaults import AS_OF
from tickstack.schemas import BAR_MESSAGE_FIELDS, BAR_RECORD
from tickstack.sinks.snapshot import latest_snapshot, write_snapshot
from tickstack.sinks.topics import as_messages, write_topic
from tickstack.sources.tables import quotes_in_range as select_range
from tickstack.sources.tables import read_table
from tickstack.workspace import run_dir

PRICES = ("open", "high", "low", "close")


def scale_quotes(quotes: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Prices from thousands to units rounded to the market's places; time normalised to
    yyyy-MM-dd HH:mm:ss when it parses as a date or a date and time, else null."""
    return quotes.withColumns({c: scale_price(c, market) for c in PRICES}).withColumn(
        "time", format_bar_time("time")
    )


def member_quotes(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """Landed quotes of index members dated in [start, end], unchanged."""
    quotes = read_table(spark, data_dir, "daily_quotes")
    members = restrict_to_universe(quotes, read_table(spark, data_dir, "universe"))
    return select_range(members, start, end)


def weekly_bars(quotes: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """One bar record per (ticker, date) from landed quotes: the latest fetch wins, then the
    greater fetch id, close, open, high, low and volume; prices scaled, time normalised."""
    dated = quotes.withColumn("_date", utc_date(quote_instant("time")))
    latest = keep_greatest(
        dated, ["ticker", "_date"], ["fetched_at", "fetch_id", "close", "open", "high", "low", "volume"]
    )
    return latest.transform(scale_quotes, market).select(*BAR_RECORD.fieldNames())


def pack_weekly_bars(bars: DataFrame) -> DataFrame:
    """One message per symbol: key = ticker, value = its bars ordered by time."""
    return pack_records(bars, ["ticker"], "time", BAR_MESSAGE_FIELDS).select("key", "value")


def quotes_in_range(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Landed quotes of index members dated in the week before ``as_of``, unchanged."""
    start, end = last_week_range(as_of)
    return member_quotes(spark, data_dir, start, end)


def scale_daily_quotes(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """All landed quotes with prices in units and normalised bar times."""
    return scale_quotes(read_table(spark, data_dir, "daily_quotes"), market)


def publish_daily_bars(spark: SparkSession, data_dir: str, as_of: str = AS_OF, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The daily-bar messages for the week before ``as_of``: one per member symbol."""
    start, end = last_week_range(as_of)
    return pack_weekly_bars(weekly_bars(member_quotes(spark, data_dir, start, end), market))


def daily_bar_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Publisher output as topic message rows, stamped with the publication instant."""
    return as_messages(messages, topic)


def daily_bar_snapshot(messages: DataFrame) -> DataFrame:
    """Latest records per symbol of published daily-bar messages."""
    rows = messages.select("key", "value", "timestamp", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    return latest_snapshot(rows, BAR_RECORD)


def archive_reconciliation(
    spark: SparkSession, data_dir: str, topic_path: str | None = None, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """The landed bar of every symbol and date against the archived one: same, changed, extra (archive
    only) or missing.  The missing ones are published again, one message per symbol, to ``topic_path``
    (by default a folder of this run)."""
    day = utc_date(quote_instant("time"))
    values = ("open", "high", "low", "close", "volume")

    def side(bars: DataFrame, name: str) -> DataFrame:
        columns = [F.col(c).alias(f"{name}_{c}") for c in values]
        return bars.select("ticker", day.alias("bar_date"), *columns, F.lit(True).alias(name)).dropna(subset=["ticker", "bar_date"])

    landed = weekly_bars(read_table(spark, data_dir, "daily_quotes").filter(day.isNotNull() & F.col("ticker").isNotNull()), market)
    dated = read_table(spark, data_dir, "bar_archive").withColumn("_date", day)
    archived = keep_greatest(dated, ["ticker", "_date"], [*BAR_PREFERENCE, "time"])
    both = side(landed, "quote").join(side(archived, "archive"), ["ticker", "bar_date"], "full")
    differs = ~F.col("quote_volume").eqNullSafe(F.col("archive_volume"))
    for c in PRICES:
        a, b = F.col(f"quote_{c}"), F.col(f"archive_{c}")
        differs = differs | (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > 0.01, F.lit(False))
    status = (F.when(F.col("archive").isNull(), "missing").when(F.col("quote").isNull(), "extra")
              .when(differs, "changed").otherwise("same"))
    run = run_dir(spark, "archive_reconciliation")
    both.withColumn("status", status).write.parquet(f"{run}/compared")  # once, for the messages and the report
    compared = spark.read.parquet(f"{run}/compared")

    missing = landed.withColumn("bar_date", day).join(compared.filter("status = 'missing'"), ["ticker", "bar_date"], "left_semi")
    messages = daily_bar_messages(pack_weekly_bars(missing.drop("bar_date")), market.bar_topic)
    write_topic(messages, topic=market.bar_topic, path=topic_path or f"{run}/topic")
    return compared.select("ticker", "bar_date", "status", "quote_close", "archive_close")


def ranking_from_quotes(spark: SparkSession, data_dir: str, as_of: str = AS_OF, market: Market = DEFAULT_MARKET) -> DataFrame:
    """End to end from landed quotes: publish last week's member bars, read the messages back
    and rank them per day."""
    published = publish_daily_bars(spark, data_dir, as_of, market).select(
        "key", "value", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    return ranked(flatten_messages(published, BAR_RECORD), market)


def run_publish_daily_bars(
    spark: SparkSession,
    data_dir: str,
    snapshot_path: str,
    topic_path: str | None = None,
    bootstrap_servers: str | None = None,
    as_of: str = AS_OF,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """The weekly bar publisher end to end: one message per member symbol written to the daily
    topic, keyed by symbol, and the per-symbol snapshot of the latest records replaced."""
    messages = daily_bar_messages(publish_daily_bars(spark, data_dir, as_of, market), market.bar_topic).persist()
    write_topic(messages, topic=market.bar_topic, bootstrap_servers=bootstrap_servers, path=topic_path)
    write_snapshot(daily_bar_snapshot(messages), snapshot_path)
    return messages
