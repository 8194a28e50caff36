"""Intraday trade operators: price moves, minute offsets and thinning to one trade per minute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstack.functions.prices import scale_price
from tickstack.functions.times import in_trading_session, session_minute
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.operators.dedup import keep_least

# A vendor poll of one symbol on one day: the unit within which trades are ordered and thinned.
POLL = ("ticker", "trade_date", "poll_id")


def with_scaled_price(trades: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    return trades.withColumn("price", scale_price("price", market))


def with_session_minute(trades: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Adds ``total_minutes``: minutes since the session open of the HH:mm:ss ``time``."""
    return trades.withColumn("total_minutes", session_minute("time", market))


# Rows of one window partition at most: a partition is a range of this many seq values.
SEQ_CHUNK = 1_000_000


def with_prev_price_change(
    trades: DataFrame,
    partition: Sequence[str] = POLL,
    order: str = "seq",
    tiebreak: Sequence[str] = (),
    chunk: int = SEQ_CHUNK,
) -> DataFrame:
    """Adds ``prevPriceChange``: price minus the previous row's price in ``order`` (then
    ``tiebreak``, ascending, nulls first) within ``partition``; 0.0 for the first row or when
    either price is null.  Also adds ``_repeat``, true for a row whose previous row has the same
    ``order`` value (a landed copy), so thinning keeps the first copy.

    No task receives a whole partition, however large one poll is: each partition is cut into
    ranges of ``chunk`` values of the integral ``order`` column, the lag is taken within each
    range, and the first row of a range takes the last price of the partition's previous range
    from a table with one row per range.  A partition of ordinary size is a single range."""
    # Ranges only need to be contiguous and in order: a floor of the rounded quotient never
    # decreases as the order value grows, so results do not depend on where a range ends.
    # Plain (not null-safe) equality on these keys keeps the rows' own partitioning for the
    # join: the struct key compares null fields as equal, and a null order value gets the
    # lowest range, as it sorts first.
    pk = F.struct(*partition)
    rng = F.coalesce(F.floor(F.col(order) / F.lit(chunk)), F.lit(-(2**63)))
    rows = trades.withColumns({"_pk": pk, "_chunk": rng})
    w = Window.partitionBy("_pk", "_chunk").orderBy(order, *tiebreak)
    rows = rows.withColumns(
        {
            "_prev": F.lag("price").over(w),
            "_repeat": F.coalesce(F.lag(order).over(w) == F.col(order), F.lit(False)),
            "_first": F.row_number().over(w) == 1,
        }
    )
    # The last price of each range; without tie-break columns max_by keeps fixed-width
    # buffers, so Spark aggregates it by hashing instead of sorting.
    if tiebreak:
        last_price = F.max(F.struct(order, *tiebreak, F.col("price").alias("_price")))["_price"]
    else:
        last_price = F.max_by("price", order)
    last = rows.groupBy("_pk", "_chunk").agg(last_price.alias("_last"))
    before = Window.partitionBy("_pk").orderBy("_chunk")
    carry = last.select(
        F.col("_pk").alias("_cpk"), F.col("_chunk").alias("_cchunk"), F.lag("_last").over(before).alias("_carry")
    ).filter(F.col("_carry").isNotNull())
    joined = rows.join(carry, (rows["_pk"] == carry["_cpk"]) & (rows["_chunk"] == carry["_cchunk"]), "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn("prevPriceChange", F.coalesce(F.col("price") - prev, F.lit(0.0))).drop(
        "_pk", "_chunk", "_prev", "_first", "_cpk", "_cchunk", "_carry"
    )


def first_per_minute(
    trades: DataFrame, partition: Sequence[str] = POLL, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keeps the least row in ``order`` of each ``partition`` and ``total_minutes`` (a null
    minute is one group of its own).  An aggregate with map-side combining: each task reduces
    its rows to one per minute before the shuffle, so a busy minute is never gathered whole."""
    return keep_least(trades, [*partition, "total_minutes"], list(order))


def minute_ticks(
    trades: DataFrame,
    partition: Sequence[str] = POLL,
    market: Market = DEFAULT_MARKET,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """The minute-tick records of landed trades: scale prices, take each price move against
    the previous raw trade (before thinning), add minute offsets, keep the first trade of each
    minute.  ``tiebreak`` orders rows that share a ``seq``."""
    return (
        trades.transform(with_scaled_price, market)
        .transform(with_prev_price_change, partition, "seq", tiebreak)
        .transform(with_session_minute, market)
        .transform(first_per_minute, partition, ("seq", "_repeat"))
        .drop("_repeat")
    )


def with_session_flag(
    trades: DataFrame, market: Market = DEFAULT_MARKET, day: str = "trade_date", time: str = "time"
) -> DataFrame:
    """Adds ``in_session``: the trade lies in a continuous session on a weekday."""
    return trades.withColumn("in_session", in_trading_session(day, time, market))
