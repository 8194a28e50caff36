"""Time parsing and calendar expressions.

Every expression here gives the same instant or date whatever the session time zone is: text
is parsed with an explicit zone suffix, and dates are taken from epoch microseconds shifted by
the zone's offset, never from a cast that reads the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstack.market import DEFAULT_MARKET, Market

BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
TICK_TIME_FORMAT = "HH:mm:ss"
_DAY_MICROS = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str, pattern: str, tz: str = "UTC") -> Column:
    """Instant of ``text`` read exactly in ``pattern``, which begins with yyyy-, as the wall clock of
    ``tz``; null if it does not parse (surrounding spaces, other layouts, years of more than four
    digits or with a sign, and impossible values all give null)."""
    four_digit_year = F.substring(_col(text), 5, 1) == "-"
    return F.when(four_digit_year, F.try_to_timestamp(F.concat(_col(text), F.lit(" " + tz)), F.lit(pattern + " VV")))


def bar_event_time(time: Column | str = "time") -> Column:
    """``@timestamp`` of a bar: its time text read exactly as yyyy-MM-dd HH:mm:ss in UTC."""
    return parse_wall_clock(time, BAR_TIME_FORMAT, "UTC")


def quote_instant(time: Column | str = "time") -> Column:
    """A vendor bar time, written either yyyy-MM-dd or yyyy-MM-dd HH:mm:ss, as a UTC instant."""
    return F.coalesce(
        parse_wall_clock(time, BAR_TIME_FORMAT, "UTC"), parse_wall_clock(time, DATE_FORMAT, "UTC")
    )


def format_bar_time(time: Column | str = "time") -> Column:
    """A vendor bar time (yyyy-MM-dd or yyyy-MM-dd HH:mm:ss) normalised to yyyy-MM-dd HH:mm:ss;
    null when it is null or in any other layout."""
    return utc_text(quote_instant(time))


def format_tick_time(time: Column | str = "time") -> Column:
    """A vendor trade time reduced to HH:mm:ss: the time of day of a yyyy-MM-dd HH:mm:ss text,
    or an HH:mm:ss text itself; null otherwise."""
    full = parse_wall_clock(time, BAR_TIME_FORMAT, "UTC")
    return F.when(_time_of_day_valid(time), _col(time)).otherwise(F.substring(utc_text(full), 12, 8))


def to_exchange_time(ts: Column | str, market: Market = DEFAULT_MARKET) -> Column:
    """Exchange wall clock of instant ``ts`` as a timestamp without time zone."""
    return F.timestamp_micros(local_micros(ts, market.exchange_tz)).cast("timestamp_ntz")


def local_micros(ts: Column | str, tz: str) -> Column:
    """Wall clock of instant ``ts`` in zone ``tz``, as microseconds since the epoch."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts: Column | str, tz: str) -> Column:
    """Calendar date of instant ``ts`` in zone ``tz``."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / _DAY_MICROS).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of instant ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _DAY_MICROS).cast("int"))


def utc_text(ts: Column | str, with_time: bool = True) -> Column:
    """Instant ``ts`` written as UTC wall clock, yyyy-MM-dd HH:mm:ss (or yyyy-MM-dd)."""
    day = utc_date(ts).cast("string")
    if not with_time:
        return day
    second = F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(_DAY_MICROS)) / 1_000_000).cast("int")
    clock = F.format_string(
        "%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60
    )
    return F.when(_col(ts).isNotNull(), F.concat_ws(" ", day, clock))


def stitch_local_time(day: Column | str, time: Column | str, tz: str) -> Column:
    """Instant of local calendar ``day`` at time of day ``time`` (HH:mm:ss) in zone ``tz``;
    null when the time does not parse."""
    return parse_wall_clock(F.concat_ws(" ", _col(day).cast("string"), _col(time)), BAR_TIME_FORMAT, tz)


def tick_event_time(kafka_ts: Column | str, time: Column | str, market: Market = DEFAULT_MARKET) -> Column:
    """Event time of a dateless tick: the exchange date of its arrival joined to its time of day,
    read as exchange wall clock.  A tick delivered after local midnight takes the next date."""
    return stitch_local_time(local_date(kafka_ts, market.exchange_tz), time, market.exchange_tz)


# Exactly the texts a strict HH:mm:ss parse accepts: two-digit hour 00-23, minute and second 00-59.
_TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _time_of_day_valid(time: Column | str) -> Column:
    return F.coalesce(_col(time).rlike(_TIME_OF_DAY), F.lit(False))


def _hour(time: Column | str) -> Column:
    return F.substring(_col(time), 1, 2).cast("int")


def _minute(time: Column | str) -> Column:
    return F.substring(_col(time), 4, 2).cast("int")


def session_minute(time: Column | str = "time", market: Market = DEFAULT_MARKET) -> Column:
    """``total_minutes``: hour * 60 + minute - open minute of a HH:mm:ss time, so 09:15 is 0,
    earlier times are negative and the lunch break is counted; null if the time does not parse."""
    return F.when(
        _time_of_day_valid(time), _hour(time) * 60 + _minute(time) - F.lit(market.open_minute)
    ).cast("int")


def _in_sessions(hhmm: Column, market: Market) -> Column:
    cond = F.lit(False)
    for lo, hi in market.sessions:
        cond = cond | hhmm.between(lo, hi)
    return cond


def in_trading_session(day: Column | str, time: Column | str, market: Market = DEFAULT_MARKET) -> Column:
    """True when exchange date ``day`` is Monday to Friday and hour * 100 + minute of the
    HH:mm:ss ``time`` lies in a session; seconds are ignored.  Holidays are not known.  Null
    when the time does not parse."""
    hhmm = _hour(time) * 100 + _minute(time)
    return F.when(_time_of_day_valid(time), (F.weekday(_col(day)) <= 4) & _in_sessions(hhmm, market))


def tick_in_session(kafka_ts: Column | str, time: Column | str, market: Market = DEFAULT_MARKET) -> Column:
    """Session test of a dateless tick's event time on the exchange clock: the exchange date of
    its arrival and its HH:mm:ss time.  Equal to testing ``tick_event_time``
    on the exchange clock in a zone without daylight-saving gaps, without parsing the time again."""
    return in_trading_session(local_date(kafka_ts, market.exchange_tz), time, market)


def last_week_start(as_of: Column | str) -> Column:
    """Monday of the week before ``as_of``'s week (weeks start on Monday)."""
    d = _col(as_of)
    return F.date_sub(d, F.weekday(d) + 7)


def last_week_end(as_of: Column | str) -> Column:
    """Saturday of the week before ``as_of``'s week: the ranking window is Monday to Saturday."""
    return F.date_add(last_week_start(as_of), 5)


def week_start(day: Column | str) -> Column:
    """Monday of ``day``'s week."""
    d = _col(day)
    return F.date_sub(d, F.weekday(d))


def time_text_between(time: Column | str, start: dt.date, end: dt.date) -> Column:
    """A string range on a bar time text that every time dated in [start, end] satisfies: both
    accepted layouts begin with the yyyy-MM-dd date.  It is only a pre-filter (other texts may
    pass too), but a plain comparison on the column reaches the parquet scan, where row-group
    statistics skip data outside the dates."""
    return (_col(time) >= F.lit(start.isoformat())) & (_col(time) < F.lit((end + dt.timedelta(days=1)).isoformat()))


def last_week_range(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """Monday and Saturday of the week before ``as_of``, as Python dates for literal filters."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = day - dt.timedelta(days=day.weekday() + 7)
    return start, start + dt.timedelta(days=5)
