"""Bar returns and the per-day ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstack.functions.prices import daily_change, daily_pct_change
from tickstack.functions.times import bar_event_time, utc_date, week_start
from tickstack.market import DEFAULT_MARKET, Market


def with_bar_time(bars: DataFrame) -> DataFrame:
    """Adds ``event_time`` (time read exactly as yyyy-MM-dd HH:mm:ss in UTC, else null) and
    ``date_only``, its date."""
    return bars.withColumn("event_time", bar_event_time("time")).withColumn(
        "date_only", utc_date("event_time")
    )


def with_returns(bars: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Adds ``daily_change`` = close - open and ``daily_pct_change`` rounded to the market's
    places, null for a zero or null open."""
    return bars.withColumns(
        {"daily_change": daily_change(), "daily_pct_change": daily_pct_change(market=market)}
    )


def with_week_start(df: DataFrame, column: str = "date_only", out: str = "week_start") -> DataFrame:
    return df.withColumn(out, week_start(column))


def rank_desc(df: DataFrame, within: Sequence[str], by: str, out: str) -> DataFrame:
    """SQL ``rank()`` of ``by`` descending with nulls last, within each ``within`` group: ties
    share a rank and the next rank skips.

    The rank of a row is one plus the number of rows of its group with a strictly greater
    value.  That is computed on the distinct (group, value) pairs with their row counts, whose
    number is bounded by the value domain rather than the row count, and joined back.  No task
    has to sort a whole group, however many rows one day holds; adaptive execution broadcasts
    the small count table once its size is known.
    """
    within = list(within)
    counts = df.groupBy(*within, by).agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(*within)
        .orderBy(F.col(by).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    names = [f"_k{i}" for i in range(len(within) + 1)]
    levels = counts.select(
        *[F.col(c).alias(n) for c, n in zip(within + [by], names)],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(out),
    )
    cond = [df[c].eqNullSafe(levels[n]) for c, n in zip(within + [by], names)]
    return df.join(levels, cond, "inner").select(*[df[c] for c in df.columns], levels[out])


def rank_in_day(bars: DataFrame) -> DataFrame:
    """Adds ``rank_in_day``: rank of ``daily_pct_change`` among all bars of the same
    ``date_only``, best first, nulls last."""
    return rank_desc(bars, ["date_only"], "daily_pct_change", "rank_in_day")
