"""The minute-tick publisher run on landed trades arriving as a stream.

The rows of one poll may lie in several files and so reach the stream in several micro-batches.  The stream
keeps each poll's rows in its state, and whenever some arrive it publishes the poll again, whole.  A message
replaces earlier ones of the same poll, so that the topic ends up the same however the rows were cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickstack.market import DEFAULT_MARKET, Market
from tickstack.operators.dedup import keep_greatest
from tickstack.operators.ticks import POLL
from tickstack.plans.ticks import publish_ticks_of
from tickstack.schemas import TICK_RECORD
from tickstack.sinks.snapshot import latest_snapshot, write_snapshot
from tickstack.sinks.topics import as_messages, header_value, write_topic
from tickstack.sources.files import FILES_PER_BATCH
from tickstack.sources.tables import stream_table
from tickstack.streaming.common import await_done, compact, read_resolved, with_trigger
from tickstack.workspace import run_dir


def whole_polls(trades: DataFrame, keep: str | None = None) -> DataFrame:
    """Every poll that a stream of ``trades`` has rows of, with all its rows so far as the array ``trades``.  With
    ``keep``, such as "2 days", a poll leaves the state once polls that much younger have arrived; rows that come
    later still are dropped.  Without it nothing is, which suits landed trades in no order of arrival."""
    keys = [*POLL, "fetched_at"] if keep else [*POLL]
    rows = trades.withWatermark("fetched_at", keep) if keep else trades
    return rows.groupBy(*keys).agg(F.collect_list(F.struct(*(F.col(c) for c in trades.columns))).alias("trades"))


def publish_batch(
    topic_path: str | None,
    snapshot_path: str,
    market: Market = DEFAULT_MARKET,
    bootstrap_servers: str | None = None,
):
    """Micro-batch handler: pack the batch's polls, all of them whole, into messages, write them to
    the intraday topic keyed by symbol with the poll id as a header,
    and store the batch's latest records per symbol.  File outputs are per batch, so a retried
    batch replaces its own output."""
    def handle(trades: DataFrame, batch_id: int) -> None:
        packed = publish_ticks_of(trades, market)
        messages = as_messages(packed, market.tick_topic, timestamp="fetched_at", headers={"poll_id": "poll_id"}).persist()
        try:
            target = None if bootstrap_servers else f"{topic_path}/batch_id={batch_id}"
            write_topic(messages, topic=market.tick_topic, bootstrap_servers=bootstrap_servers, path=target, mode="overwrite")
            snap = latest_snapshot(
                messages.select("key", "value", "timestamp", F.lit(0).alias("partition"),
                                header_value("poll_id").cast("long").alias("offset")),
                TICK_RECORD, position="poll_id",
            )
            write_snapshot(snap.withColumn("revision", F.lit(batch_id).cast("long")), f"{snapshot_path}/batch_id={batch_id}")
        finally:
            messages.unpersist()

    return handle


def start_publisher(
    trades: DataFrame,
    topic_path: str | None,
    snapshot_path: str,
    checkpoint: str,
    trigger: str | None = "1 minute",
    market: Market = DEFAULT_MARKET,
    bootstrap_servers: str | None = None,
    keep: str | None = None,
) -> StreamingQuery:
    """Publishes a stream of ``trades``; see ``whole_polls`` for ``keep``."""
    publish = publish_batch(topic_path, snapshot_path, market, bootstrap_servers)

    def handle(polls: DataFrame, batch_id: int) -> None:
        publish(polls.select(F.inline("trades")), batch_id)

    writer = whole_polls(trades, keep).writeStream.outputMode("update").foreachBatch(handle)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def read_published(spark: SparkSession, topic_path: str) -> DataFrame:
    """Messages the publisher wrote to a file topic, with the poll id from their header: of each poll the
    last one, which holds all its trades."""
    messages = spark.read.parquet(topic_path).select(
        header_value("poll_id").cast("long").alias("poll_id"), "key", "value", F.col("batch_id").cast("long").alias("revision"))
    return keep_greatest(messages, ["poll_id", "key"], ["revision"]).drop("revision")


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("records", T.ArrayType(TICK_RECORD)), T.StructField("revision", T.LongType()),
])


def _latest_per_symbol(stored: DataFrame) -> DataFrame:
    """The last poll of each symbol as last published; of polls that arrived together the one with the higher id."""
    return keep_greatest(stored, ["ticker"], ["fetched_at", "poll_id", "revision"])


def read_tick_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The per-symbol snapshot: the latest records over the newest compacted snapshot and every
    batch the publisher stored after it."""
    return read_resolved(spark, snapshot_path, SNAPSHOT_SCHEMA, _latest_per_symbol, "json")


def compact_tick_snapshot(spark: SparkSession, snapshot_path: str) -> int | None:
    """Stores the resolved snapshot so later reads skip the batches it covers (see ``compact``)."""
    return compact(spark, snapshot_path, SNAPSHOT_SCHEMA, _latest_per_symbol, "json")


def publish_minute_ticks_stream(
    spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Streams all landed trades through the publisher until caught up and returns each poll's
    message from the topic."""
    run = run_dir(spark, "publish_minute_ticks_stream")
    trades = stream_table(spark, data_dir, "trades", max_files_per_trigger)
    await_done(start_publisher(trades, f"{run}/topic", f"{run}/snapshot", f"{run}/checkpoint", None, market))
    return read_published(spark, f"{run}/topic")


def run_publisher_on_folder(
    spark: SparkSession,
    trades_path: str,
    bootstrap_servers: str,
    snapshot_path: str,
    checkpoint: str,
    trigger: str | None = "1 minute",
    market: Market = DEFAULT_MARKET,
    keep: str = "2 days",
) -> StreamingQuery:
    """Starts the minute-tick publisher on a folder receiving landed trade files, publishing to the
    intraday Kafka topic.  Polls stay in its state for ``keep``."""
    from tickstack.schemas import TRADES
    from tickstack.sources.files import stream_parquet

    trades = stream_parquet(spark, trades_path, TRADES)
    return start_publisher(trades, None, snapshot_path, checkpoint, trigger, market, bootstrap_servers, keep)
