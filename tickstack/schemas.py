"""Declared schemas of every table and message payload.

Reading with a declared schema avoids an inference scan over the whole input and keeps column
types stable: ``volume`` is a 64-bit integer everywhere, because vendor volumes can exceed 32 bits.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BinaryType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One daily bar inside a message payload; time is "yyyy-MM-dd HH:mm:ss".
BAR_RECORD = struct(
    ("ticker", S), ("time", S), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L)
)

# One minute tick inside a message payload; time is "HH:mm:ss" with no date.
TICK_RECORD = struct(
    ("ticker", S), ("time", S), ("price", D), ("volume", L), ("match_type", S), ("id", S),
    ("total_minutes", I), ("prevPriceChange", D),
)

# Field order of the JSON objects the publishers write.
BAR_MESSAGE_FIELDS = ("time", "open", "high", "low", "close", "volume", "ticker")
TICK_MESSAGE_FIELDS = (
    "time", "price", "volume", "match_type", "id", "ticker", "total_minutes", "prevPriceChange",
)

# Message envelope as a Kafka source delivers it.
MESSAGE = struct(
    ("key", B), ("value", B), ("topic", S), ("partition", I), ("offset", L),
    ("timestamp", TS), ("timestampType", I),
)

# Flattened bars as appended by the archiving stream.
ARCHIVE = T.StructType(BAR_RECORD.fields + [T.StructField("kafka_ts", TS, True)])

# Landed vendor trades, one poll of one symbol at a time.
TRADES = struct(
    ("seq", L), ("poll_id", L), ("ticker", S), ("trade_date", DT), ("time", S), ("price", D),
    ("volume", L), ("match_type", S), ("id", S), ("fetched_at", TS),
)

# Landed vendor daily bars, one fetch of one symbol at a time.
DAILY_QUOTES = struct(
    ("fetch_id", L), ("ticker", S), ("time", S), ("open", D), ("high", D), ("low", D),
    ("close", D), ("volume", L), ("fetched_at", TS),
)

# Members of the tracked index.
UNIVERSE = struct(("ticker", S), ("index_code", S))

MEMBERSHIP = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("index_code", T.StringType()),
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
])

TABLES = {
    "trades": TRADES,
    "tick_messages": MESSAGE,
    "bar_messages": MESSAGE,
    "bar_archive": ARCHIVE,
    "daily_quotes": DAILY_QUOTES,
    "universe": UNIVERSE,
    "index_membership": MEMBERSHIP,
}

# Columns of the weekly ranking (the stock_historical documents).
RANKING_COLUMNS = (
    "ticker", "time", "open", "high", "low", "close", "volume", "kafka_ts", "event_time",
    "daily_change", "daily_pct_change", "date_only", "rank_in_day",
)

# Columns of real-time tick rows (the stock_realtime documents).
REALTIME_COLUMNS = tuple(TICK_RECORD.fieldNames()) + ("kafka_ts", "event_time")
