"""Price scaling and daily returns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstack.market import DEFAULT_MARKET, Market


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_price(price: Column | str, market: Market = DEFAULT_MARKET) -> Column:
    """Vendor price in thousands to units, rounded half-up to the market's places."""
    return F.round(_col(price) * F.lit(market.price_factor), market.price_places)


def daily_change(close: Column | str = "close", open_: Column | str = "open") -> Column:
    """Close minus open of the same bar (not the previous close)."""
    return _col(close) - _col(open_)


def daily_pct_change(
    close: Column | str = "close", open_: Column | str = "open", market: Market = DEFAULT_MARKET
) -> Column:
    """(close - open) / open * 100 rounded half-up; null when open is 0 or null."""
    ratio = F.try_divide(daily_change(close, open_), F.nullif(_col(open_), F.lit(0.0)))
    return F.round(ratio * 100, market.pct_places)
