"""Daily-bar messages streamed into the append-only bar archive."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstack.operators.messages import flatten_messages
from tickstack.schemas import BAR_RECORD
from tickstack.sinks.archive import rewrite_archive, write_archive
from tickstack.sources.archive import read_archive
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.sources.tables import read_table, stream_table
from tickstack.sources.topics import read_topic
from tickstack.streaming.common import await_done, with_trigger
from tickstack.workspace import run_dir


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps for as long as its checkpoint lives."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def start_archive(
    messages: DataFrame,
    archive_path: str,
    checkpoint: str,
    trigger: str | None = "1 minute",
    fmt: str = "json",
) -> StreamingQuery:
    """Flattens a stream of bar messages and adds one row per payload record, with its
    ``kafka_ts``, to the archive.  Nothing is deduplicated.  Each micro-batch is a load named after
    the stream and the batch, so a restart repeats no row and other writers can add to the same
    archive."""
    own_id: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not own_id:  # the checkpoint names the stream only once it runs
            own_id.append(stream_id(batch.sparkSession, checkpoint))
        write_archive(flatten_messages(batch, BAR_RECORD), archive_path, fmt, f"{own_id[0]}-{batch_id}")

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_json_archive(spark: SparkSession, path: str) -> DataFrame:
    """The JSON-lines archive written by ``start_archive``."""
    return read_archive(spark, path, "json")


def archive_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the whole daily-bar topic into a new archive until caught up, then reads the
    archive back."""
    run = run_dir(spark, "archive_bars")
    await_done(start_archive(stream_table(spark, data_dir, "bar_messages"), f"{run}/archive", f"{run}/checkpoint", None))
    return read_json_archive(spark, f"{run}/archive")


def archive_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archive through all that happens to it: existing history is added as a batch, the daily-bar
    topic is streamed in and the stream restarted, the files are rewritten and the stream goes on
    into the new ones.  Returns the archive as read back, every row once."""
    run = run_dir(spark, "archive_continuation")
    first, checkpoint = f"{run}/archive", f"{run}/checkpoint"
    write_archive(read_table(spark, data_dir, "bar_archive"), first)
    for archive in (first, first, f"{run}/rewritten"):
        if archive != first:
            rewrite_archive(spark, first, archive, "parquet")
        await_done(start_archive(stream_table(spark, data_dir, "bar_messages"), archive, checkpoint, None, "parquet"))
    return read_archive(spark, archive)


def run_archive_from_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    archive_path: str,
    checkpoint: str,
    starting_offsets: str = "earliest",
    trigger: str | None = "1 minute",
    min_partitions: int | None = None,
    market: Market = DEFAULT_MARKET,
) -> StreamingQuery:
    """Starts the archiving stream on the daily-bar Kafka topic: a micro-batch every
    ``trigger`` (or until caught up with None), resuming from ``checkpoint``; on a first start
    it reads from ``starting_offsets``."""
    messages = read_topic(
        spark, topic=market.bar_topic, bootstrap_servers=bootstrap_servers,
        starting_offsets=starting_offsets, min_partitions=min_partitions,
    )
    return start_archive(messages, archive_path, checkpoint, trigger)
