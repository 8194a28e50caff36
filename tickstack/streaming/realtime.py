"""The real-time tick stream: flatten tick messages, give each record an event time, and feed
the console and the real-time index from one read of the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickstack.functions.times import local_date, tick_in_session
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.operators.dedup import keep_greatest
from tickstack.plans.ticks import realtime_rows
from tickstack.schemas import REALTIME_COLUMNS, TICK_RECORD
from tickstack.sinks.index import BulkIndexWriter, FolderTransport, index_actions
from tickstack.sources.tables import stream_table
from tickstack.sources.topics import read_topic
from tickstack.streaming.common import (
    BatchSink, await_done, compact, console_sink, fan_out, read_batches, read_resolved, table_sink, with_trigger,
)
from tickstack.workspace import run_dir

DOC_KEY = ("ticker", "local_date", "total_minutes")
WRITE_ORDER = ("kafka_ts", "partition", "offset", "pos")

REALTIME_SCHEMA = T.StructType(
    TICK_RECORD.fields + [T.StructField("kafka_ts", T.TimestampType()), T.StructField("event_time", T.TimestampType())]
)
INDEXED_SCHEMA = T.StructType(
    REALTIME_SCHEMA.fields
    + [T.StructField("local_date", T.DateType()), T.StructField("partition", T.IntegerType()),
       T.StructField("offset", T.LongType()), T.StructField("pos", T.IntegerType())]
)


def realtime_stream(messages: DataFrame, market: Market = DEFAULT_MARKET, session_only: bool = False) -> DataFrame:
    """Tick rows with event time; with ``session_only`` only rows whose event time falls in a
    trading session on the exchange clock (off by default: no row is dropped)."""
    rows = realtime_rows(messages, market)
    if session_only:
        rows = rows.filter(tick_in_session("kafka_ts", "time", market))
    return rows.select(*REALTIME_COLUMNS)


def index_sink(writer: BulkIndexWriter, index: str, id_cols: Sequence[str] | None = None, doc_cols: Sequence[str] | None = None) -> BatchSink:
    """Bulk-indexes each micro-batch from the executors."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer.write(index_actions(batch, index, id_cols, doc_cols))

    return write


def start_realtime(
    messages: DataFrame,
    sinks: Sequence[BatchSink],
    checkpoint: str,
    trigger: str | None = "1 minute",
    session_only: bool = False,
    market: Market = DEFAULT_MARKET,
) -> StreamingQuery:
    """Runs the real-time stream with every sink fed from one ``foreachBatch``: each
    micro-batch of messages is parsed once, persisted and handed to
    every sink."""
    feed = fan_out(sinks)

    def handle(batch: DataFrame, batch_id: int) -> None:
        feed(realtime_stream(batch, market, session_only), batch_id)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def _run_realtime(spark: SparkSession, data_dir: str, job: str, session_only: bool, market: Market) -> DataFrame:
    run = run_dir(spark, job)
    writer = BulkIndexWriter(FolderTransport(f"{run}/index"))
    sinks = [console_sink(), index_sink(writer, market.realtime_index), table_sink(f"{run}/rows")]
    await_done(start_realtime(stream_table(spark, data_dir, "tick_messages"), sinks, f"{run}/checkpoint", None, session_only, market))
    return read_batches(spark, f"{run}/rows", REALTIME_SCHEMA).select(*REALTIME_COLUMNS)


def realtime_ticks(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Streams the whole tick topic through the real-time job (console and index) until caught
    up and returns the rows it produced."""
    return _run_realtime(spark, data_dir, "realtime_ticks", False, market)


def session_ticks_stream(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The real-time job with its trading-session filter on."""
    return _run_realtime(spark, data_dir, "session_ticks_stream", True, market)


def keyed_tick_rows(messages: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Tick rows with their exchange ``local_date`` and message position; rows lacking a part
    of the document id (ticker, local_date, total_minutes) drop."""
    rows = realtime_rows(messages, market, with_position=True).withColumn(
        "local_date", local_date("kafka_ts", market.exchange_tz)
    )
    return rows.dropna(subset=list(DOC_KEY)).select(*INDEXED_SCHEMA.fieldNames())


def last_written(rows: DataFrame) -> DataFrame:
    """Per document id, the row written last in order of kafka_ts, partition, offset, pos."""
    return keep_greatest(rows, DOC_KEY, WRITE_ORDER)


def upsert_sink(path: str, writer: BulkIndexWriter | None = None, index: str = DEFAULT_MARKET.realtime_index) -> BatchSink:
    """Upserts each micro-batch by document id: within the batch the last-written row per id
    wins; the rows are kept under ``path`` (and sent with their ``_id`` through ``writer``)."""
    store = table_sink(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = last_written(batch).persist()
        try:
            store(latest, batch_id)
            if writer is not None:
                arrival = latest.withColumn("_version", F.unix_micros("kafka_ts"))
                writer.write(index_actions(arrival, index, list(DOC_KEY), list(REALTIME_COLUMNS), version="_version"))
        finally:
            latest.unpersist()

    return write


def read_index_state(spark: SparkSession, path: str) -> DataFrame:
    """Final state of the upserted index: the last-written row of every document id (from the
    newest compaction plus the batches after it)."""
    return read_resolved(spark, path, INDEXED_SCHEMA, last_written)


def compact_index(spark: SparkSession, path: str) -> int | None:
    """Stores the index's resolved state so later reads skip the batches it covers."""
    return compact(spark, path, INDEXED_SCHEMA, last_written)


def start_upserts(messages: DataFrame, sinks: Sequence[BatchSink], checkpoint: str, trigger: str | None, market: Market) -> StreamingQuery:
    """Runs tick messages through ``sinks`` as rows that know their document id and position."""
    feed = fan_out(sinks)
    writer = messages.writeStream.foreachBatch(lambda batch, batch_id: feed(keyed_tick_rows(batch, market), batch_id))
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def realtime_tick_index(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Streams the whole tick topic into the real-time index with stable document ids, so
    repeated ticks from overlapping polls collapse, and returns the index's final state."""
    run = run_dir(spark, "realtime_tick_index")
    upsert = upsert_sink(f"{run}/index_rows", BulkIndexWriter(FolderTransport(f"{run}/index")), market.realtime_index)
    await_done(start_upserts(stream_table(spark, data_dir, "tick_messages"), [upsert], f"{run}/checkpoint", None, market))
    return read_index_state(spark, f"{run}/index_rows").select(*REALTIME_COLUMNS, "local_date")


# A repeated tick record is the same vendor trade delivered again, by an overlapping poll or a
# producer retry.  Without a vendor id, it is a record with the same contents.
RECORD_KEY = ("ticker", "local_date", "_trade")


def dedup_within_watermark(rows: DataFrame, delay: str = "1 hour", key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Drops repeated tick records inside the stream: a record whose ``key`` was already seen
    within ``delay`` of event time is dropped.  Opt-in, because rows later than the watermark
    are dropped too."""
    contents = F.to_json(F.struct("time", "price", "volume", "match_type", "total_minutes"))
    named = rows.withColumn("_trade", F.when(F.col("id").isNull(), contents).otherwise(F.concat(F.lit("id "), "id")))
    return named.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(list(key)).drop("_trade")


def tick_dedup_watermark(spark: SparkSession, data_dir: str, delay: str = "1 hour", market: Market = DEFAULT_MARKET) -> DataFrame:
    """The tick stream with repeated records dropped within an event-time watermark.  The landed
    topic is one micro-batch: its files are in no order of event time, so in later batches the
    watermark would drop older records that have not been seen yet."""
    run = run_dir(spark, "tick_dedup_watermark")
    rows = realtime_rows(stream_table(spark, data_dir, "tick_messages", None), market).withColumn(
        "local_date", local_date("kafka_ts", market.exchange_tz)
    )
    deduped = dedup_within_watermark(rows, delay).select(*REALTIME_COLUMNS, "local_date")
    query = deduped.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{run}/checkpoint")
    await_done(with_trigger(query, None).start(f"{run}/rows"))
    return spark.read.parquet(f"{run}/rows")


def run_realtime_from_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    index_writer: BulkIndexWriter,
    checkpoint: str,
    starting_offsets: str = "earliest",
    trigger: str | None = "0 seconds",
    session_only: bool = False,
    console_rows: int = 20,
    min_partitions: int | None = None,
    market: Market = DEFAULT_MARKET,
    state_path: str | None = None,
) -> StreamingQuery:
    """Starts the real-time job on the intraday Kafka topic: each micro-batch is printed and
    bulk-indexed into the real-time index, both fed from one read of the topic.  The default
    trigger starts a micro-batch as soon as the previous one ends.

    With ``state_path`` documents are upserted by (ticker, local date, minute) and versioned by
    arrival, so repeated ticks collapse and an older record that comes later replaces nothing; the
    rows are kept there too (see ``read_index_state``)."""
    messages = read_topic(
        spark, topic=market.tick_topic, bootstrap_servers=bootstrap_servers,
        starting_offsets=starting_offsets, min_partitions=min_partitions,
    )
    if state_path:
        return start_upserts(messages, [console_sink(console_rows), upsert_sink(state_path, index_writer, market.realtime_index)],
                             checkpoint, trigger, market)
    sinks = [console_sink(console_rows), index_sink(index_writer, market.realtime_index)]
    return start_realtime(messages, sinks, checkpoint, trigger, session_only, market)
