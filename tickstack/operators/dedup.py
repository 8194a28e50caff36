"""Keep one row per key.

Both helpers are aggregates, not windows: ``max``/``min`` of a struct whose leading fields are
the ordering columns picks the winning row, and Spark combines partial results on the map side
before the shuffle.  A key that holds a large share of all rows is reduced to one row per task
before it is exchanged, so no single task receives the whole group.  Struct comparison puts
nulls lowest, field by field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = agg(F.struct(*order, *rest)).alias("_winner")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(*[F.col(c) for c in keys], *[F.col("_winner")[c].alias(c) for c in order + rest]).select(
        *df.columns
    )


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the row greatest in ``order`` compared in
    turn, nulls lowest; the other columns break remaining ties, so equal rows collapse."""
    return _pick(df, keys, order, F.max)


def keep_least(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the row least in ``order``."""
    return _pick(df, keys, order, F.min)


BAR_KEY = ("ticker", "time")
BAR_PREFERENCE = ("kafka_ts", "close", "open", "high", "low", "volume")


def dedup_bars(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, time) compared as raw text: the latest delivery (``kafka_ts``) wins,
    then the greater close, open, high, low and volume.  Idempotent."""
    return keep_greatest(bars, BAR_KEY, BAR_PREFERENCE)
