"""Publishing messages to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Header that keeps a message's arrival time where the topic stamps its own.
ARRIVAL = "arrival"


def as_messages(df: DataFrame, topic: str, timestamp: str | None = None, headers: dict | None = None) -> DataFrame:
    """Message rows (key, value, topic, timestamp, headers) for ``df``'s ``key`` and ``value``.
    ``headers`` maps header names to columns, carried as UTF-8 text."""
    hdrs = F.array(
        *[F.struct(F.lit(k).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for k, c in (headers or {}).items()]
    )
    ts = F.col(timestamp) if timestamp else F.current_timestamp()
    return df.select("key", "value", F.lit(topic).alias("topic"), ts.alias("timestamp"), hdrs.alias("headers"))


def header_value(name: str, headers: str = "headers"):
    """Text of header ``name`` (null when absent)."""
    hit = F.filter(F.col(headers), lambda h: h["key"] == F.lit(name))
    return F.get(hit, 0)["value"].cast("string")


def write_topic(
    messages: DataFrame,
    *,
    topic: str,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    mode: str = "append",
    options: dict | None = None,
) -> None:
    """Writes message rows, keyed by symbol, from the executors.  With ``bootstrap_servers``
    they go to Kafka topic ``topic``; otherwise they are written as parquet under ``path``
    (``mode`` "overwrite" makes a retried micro-batch replace its own files)."""
    if bootstrap_servers:
        writer = (
            messages.select("key", "value", F.array_append("headers", F.struct(
                F.lit(ARRIVAL).alias("key"), F.col("timestamp").cast("string").cast("binary").alias("value"))).alias("headers"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
        )
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if path is None:
        raise ValueError("write_topic needs bootstrap_servers or a path")
    messages.write.mode(mode).parquet(path)
