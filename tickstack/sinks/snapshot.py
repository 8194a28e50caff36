"""Per-symbol snapshot of the latest published records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstack.functions.payloads import parse_records, payload_text


def latest_snapshot(messages: DataFrame, record: T.StructType, position: str | None = None) -> DataFrame:
    """One row per message key decoded as UTF-8 (ticker): the records of its latest message,
    by timestamp, then offset, then partition; an empty array when the payload yields none.  With
    ``position`` the message's offset is kept under that name.

    The latest position per key is found first, without payloads and with map-side partial
    aggregation; a join then fetches the payloads of just those messages."""
    place = F.struct("timestamp", "offset", "partition")
    latest = messages.groupBy(payload_text("key").alias("ticker")).agg(F.max(place).alias("_last"))
    rows = messages.select(payload_text("key").alias("_key"), place.alias("_place"), "value")
    found = latest.join(rows, F.col("ticker").eqNullSafe(F.col("_key")) & (F.col("_last") == F.col("_place")))
    # A message delivered twice at one position is one message.
    found = found.groupBy("ticker", "_last").agg(F.max("value").alias("value"))
    empty = F.array().cast(T.ArrayType(record))
    kept = [F.col("_last.offset").alias(position)] if position else []
    return found.select(
        "ticker", F.col("_last.timestamp").alias("fetched_at"), *kept,
        F.coalesce(parse_records(payload_text("value"), record), empty).alias("records"),
    )


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Replaces the stored snapshot at ``path`` with ``snapshot`` (JSON lines, instants to the
    microsecond in UTC)."""
    from tickstack.sources.archive import ARCHIVE_JSON_OPTIONS

    snapshot.write.mode("overwrite").options(**ARCHIVE_JSON_OPTIONS).json(path)
