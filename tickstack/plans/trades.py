"""Jobs that treat landed trades as trades rather than poll pages: one row per trade across
overlapping polls, and daily bars rolled up from those trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.functions.prices import scale_price
from tickstack.functions.times import in_trading_session
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.operators.partitioning import deal_pieces
from tickstack.sources.tables import read_table
from tickstack.workspace import run_dir

TRADE_KEY = ("ticker", "trade_date", "id")


def distinct_trades_of(trades: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date, id): the copy that landed first (lowest seq), with the
    number of polls that carried the trade.  An aggregate with map-side combining of dealt pieces, so
    a trade repeated in many polls is reduced before the last shuffle, and no task sorts a whole input split."""
    first = F.min(F.struct("seq", "poll_id", "time", "price", "volume", "match_type", "fetched_at")).alias("_f")
    grouped = deal_pieces(trades, TRADE_KEY).groupBy(*TRADE_KEY).agg(first, F.count(F.lit(1)).alias("polls"))
    return grouped.select(
        *TRADE_KEY, F.col("_f.seq").alias("seq"), F.col("_f.poll_id").alias("poll_id"), "_f.time", "_f.price",
        "_f.volume", "_f.match_type", "_f.fetched_at", F.col("polls").cast("int").alias("polls"),
    )


def distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trades with repeats across overlapping polls removed."""
    return distinct_trades_of(read_table(spark, data_dir, "trades"))


def known_trades_of(trades: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date, id) with what is known of the trade: the time of its first copy,
    and the first price and the first volume that any copy has."""
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("seq", c)))[c].alias(c)
    dealt = deal_pieces(trades, TRADE_KEY)
    return dealt.groupBy(*TRADE_KEY).agg(F.min(F.struct("seq", "time")).alias("_f"), first("price"), first("volume")).select(
        *TRADE_KEY, F.col("_f.seq").alias("seq"), F.col("_f.time").alias("time"), "price", "volume")


def trade_bars_of(trades: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Daily bars of distinct trades: open and close are the first and last priced trades in
    order of time of day, then landing order; high and low the extremes; volume the sum; prices
    in units."""
    priced = F.when(F.col("price").isNotNull(), F.struct("time", "seq", "price"))
    bars = trades.groupBy("ticker", "trade_date").agg(
        F.min(priced)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(priced)["price"].alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("trades"),
    )
    return bars.select(
        "ticker", "trade_date", F.concat(F.col("trade_date").cast("string"), F.lit(" 00:00:00")).alias("time"),
        *[scale_price(c, market).alias(c) for c in ("open", "high", "low", "close")], "volume", "trades",
    )


def trade_bars(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Daily OHLCV bars rolled up from landed trades, each trade counted once."""
    return trade_bars_of(known_trades_of(read_table(spark, data_dir, "trades")), market)


def session_vwap_of(trades: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Per symbol, day and trading session: number, volume and volume-weighted average price, in units,
    of trades with a price and a volume; trades outside the sessions drop."""
    session = F.when(F.col("_minute") < market.sessions[1][0], "morning").otherwise("afternoon")
    inside = trades.filter(in_trading_session("trade_date", "time", market)).dropna(subset=["price", "volume"])
    clock = F.substring("time", 1, 2).cast("int") * 100 + F.substring("time", 4, 2).cast("int")
    sums = inside.withColumn("_minute", clock).groupBy("ticker", "trade_date", session.alias("session")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("volume"), F.sum(F.col("price") * F.col("volume")).alias("_value"))
    return sums.withColumn("vwap", F.try_divide("_value", F.col("volume")) * market.price_factor).drop("_value")


def session_vwap(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Volume-weighted average price per symbol, day and trading session, each trade counted once."""
    return session_vwap_of(known_trades_of(read_table(spark, data_dir, "trades")), market)


#: Size of the quantile sketches.  Their rank error is about 0.1 %, also after merging.
SKETCH_K = 4096


def daily_sizes(trades: DataFrame) -> DataFrame:
    """One small summary of trade sizes for each symbol and date: the number of trades and a quantile sketch."""
    known = known_trades_of(trades).dropna(subset=["volume"])
    return known.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("trades"), F.kll_sketch_agg_bigint("volume", F.lit(SKETCH_K)).alias("sizes"))


def size_profile(summaries: DataFrame, *by: str | Column) -> DataFrame:
    """Trades and typical sizes over the daily ``summaries`` of each group, from these alone."""
    merged = summaries.groupBy(*by).agg(F.sum("trades").alias("trades"), F.kll_merge_agg_bigint("sizes", F.lit(SKETCH_K)).alias("_sizes"))
    quantiles = {f"volume_p{p}": F.kll_sketch_get_quantile_bigint("_sizes", F.lit(p / 100)) for p in (50, 90, 99)}
    return merged.withColumns(quantiles).drop("_sizes")


def trade_size_profile(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stores the daily summaries at ``path`` (by default a new table of this run) and answers every calendar month
    from them."""
    path = path or f"{run_dir(spark, 'trade_size_profile')}/summaries"
    summaries = daily_sizes(read_table(spark, data_dir, "trades"))
    summaries.write.parquet(path)
    stored = spark.read.schema(summaries.schema).parquet(path)
    return size_profile(stored, "ticker", F.trunc("trade_date", "month").alias("month"))
