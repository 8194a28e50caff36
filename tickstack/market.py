"""Exchange settings shared by every job.

The values describe one exchange and its data vendor: the wall-clock zone, the continuous
trading sessions, the minute from which intraday offsets count, and the factor between vendor
prices (thousands of the currency) and published prices (units).  Jobs take a ``Market`` so
another exchange only needs another instance.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Market:
    # IANA zone of the exchange wall clock (UTC+7, no daylight saving).
    exchange_tz: str = "Asia/Ho_Chi_Minh"
    # Continuous sessions as inclusive (start, end) pairs of hour * 100 + minute:
    # 09:15-11:30 and 13:00-14:45; seconds are ignored, so 11:30:59 is inside.
    sessions: tuple[tuple[int, int], ...] = ((915, 1130), (1300, 1445))
    # Intraday minute offsets count from 09:15 (9 * 60 + 15 = 555).
    open_minute: int = 555
    # Vendor prices are in thousands; published prices are in units.
    price_factor: float = 1000.0
    # Decimal places kept after scaling, which removes float noise such as 32299.999999999996.
    price_places: int = 4
    # Decimal places of the daily percentage change.
    pct_places: int = 2
    # Search indices and message topics.
    historical_index: str = "stock_historical"
    realtime_index: str = "stock_realtime"
    bar_topic: str = "topic_stock_historical"
    tick_topic: str = "topic_stock_realtime"


DEFAULT_MARKET = Market()
