"""Message envelopes: flattening payloads into records and packing records into payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstack.functions.payloads import all_fields_null, parse_records, payload_text, records_json


def tag_ticker(records: DataFrame, symbol: str | None = None, key: str = "key") -> DataFrame:
    """Adds ``ticker`` to every record: the given ``symbol``, or else the message key decoded
    as UTF-8."""
    value = F.lit(symbol) if symbol is not None else payload_text(key)
    return records.withColumn("ticker", value)


def filter_ticker(df: DataFrame, symbol: str) -> DataFrame:
    """Rows of one symbol (exact match)."""
    return df.filter(F.col("ticker") == F.lit(symbol))


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Message text and arrival time: ``value`` as UTF-8 text, ``timestamp`` as ``kafka_ts``,
    keeping the message position (partition, offset)."""
    return messages.select(
        "partition", "offset", payload_text("value").alias("text"), F.col("timestamp").alias("kafka_ts")
    )


def with_records(messages: DataFrame, record: T.StructType, out: str = "records") -> DataFrame:
    """Adds the parsed payload records as an array column (null when the payload yields none)."""
    return messages.withColumn(out, parse_records(payload_text("value"), record))


def flatten_messages(messages: DataFrame, record: T.StructType, with_position: bool = False) -> DataFrame:
    """One row per payload record with the message's ``kafka_ts``; messages that yield no
    record add no row.  With ``with_position`` the rows also carry ``partition``, ``offset`` and
    ``pos``, the record's 0-based place in its payload."""
    parsed = decode_envelope(messages).withColumn("_r", parse_records("text", record))
    names = record.fieldNames()
    # The outer explode keeps Spark from inferring a non-empty-array filter, which would parse
    # every payload a second time; null elements are already all-null records, so a null
    # element here only marks a payload that yields nothing.
    if with_position:
        rows = parsed.select("partition", "offset", "kafka_ts", F.posexplode_outer("_r").alias("pos", "_e"))
        return rows.filter(F.col("_e").isNotNull()).select(
            "partition", "offset", F.col("pos").cast("int").alias("pos"),
            *[F.col("_e")[n].alias(n) for n in names], "kafka_ts",
        )
    rows = parsed.select("kafka_ts", F.explode_outer("_r").alias("_e"))
    return rows.filter(F.col("_e").isNotNull()).select(*[F.col("_e")[n].alias(n) for n in names], "kafka_ts")


def payload_audit(messages: DataFrame, record: T.StructType, source: str) -> DataFrame:
    """Per message: how many records its payload yields, how many of them are all-null, and
    whether it yields any."""
    arr = parse_records(payload_text("value"), record)
    return (
        messages.select("partition", "offset", arr.alias("_r"))
        .select(
            F.lit(source).alias("source"),
            "partition",
            "offset",
            F.coalesce(F.size("_r"), F.lit(0)).cast("int").alias("records"),
            F.coalesce(F.size(F.filter("_r", lambda r: all_fields_null(r, record))), F.lit(0))
            .cast("int")
            .alias("null_records"),
        )
        .withColumn("valid", F.col("records") > 0)
    )


def pack_records(
    rows: DataFrame,
    group: Sequence[str],
    order: str,
    fields: Sequence[str],
    key: str = "ticker",
    extra: dict | None = None,
) -> DataFrame:
    """One message per ``group``: ``key`` as UTF-8 bytes and ``value`` the UTF-8 JSON array of
    the group's rows in ``order``, as objects of ``fields`` with nulls written as null.
    ``extra`` maps output names to aggregate columns carried alongside (e.g. a timestamp).
    A group becomes one message, so group by something bounded such as a poll or a week."""
    aggs = [
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), F.struct(*fields).alias("_r")))).alias("_l"),
        F.max(key).alias("_key"),
    ]
    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
    packed = rows.groupBy(*group).agg(*aggs)
    value = records_json(F.transform("_l", lambda x: x["_r"])).cast("binary")
    return packed.select(
        *group, F.col("_key").cast("binary").alias("key"), value.alias("value"), *(extra or {}).keys()
    )
