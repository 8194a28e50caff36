"""Both search indexes loaded through the ``search_index`` data source: the ranking's history as a batch, ticks as
a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstack.functions.payloads import document_json, stable_id
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.operators.dedup import BAR_KEY
from tickstack.plans.bars import load_archive, weekly_ranking_backfill
from tickstack.schemas import REALTIME_COLUMNS
from tickstack.sinks.search_source import FORMAT, SearchIndex, find_documents
from tickstack.sources.tables import stream_table
from tickstack.streaming.common import await_done, with_trigger
from tickstack.streaming.realtime import DOC_KEY, WRITE_ORDER, keyed_tick_rows
from tickstack.workspace import run_dir


def load_ranking(ranking: DataFrame, version: int, path: str, load: str | None = None) -> None:
    """Loads ranking rows into the index at ``path``.  They replace documents of the same bar that have a lower
    ``version``."""
    ranking.sparkSession.dataSource.register(SearchIndex)
    documents = ranking.select(stable_id(*BAR_KEY).alias("id"), F.format_string("%020d", F.lit(version)).alias("version"),
                               document_json(*ranking.columns).alias("document"))
    documents.write.format(FORMAT).mode("append").options(**({"load": load} if load else {})).save(path)


def start_tick_load(messages: DataFrame, path: str, checkpoint: str, load: str, trigger: str | None = "1 minute",
                    market: Market = DEFAULT_MARKET) -> StreamingQuery:
    """Streams tick ``messages`` into the index at ``path``, a document for each symbol, date and minute of which the
    last written stays.  ``load`` names the stream and must stay the same as long as its checkpoint lives."""
    messages.sparkSession.dataSource.register(SearchIndex)
    place = (F.unix_micros("kafka_ts"), *(F.col(c).cast("long") for c in WRITE_ORDER[1:]))
    documents = keyed_tick_rows(messages, market).select(
        stable_id(*DOC_KEY).alias("id"), F.format_string("-".join(["%020d"] * len(place)), *place).alias("version"),
        document_json(*REALTIME_COLUMNS, "local_date").alias("document"))
    writer = documents.writeStream.format(FORMAT).outputMode("append").options(path=path, load=load, checkpointLocation=checkpoint)
    return with_trigger(writer, trigger).start()


def search_indexes(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Loads the ranking of every week and all ticks into their indexes and returns the documents that a search finds."""
    run = run_dir(spark, "search_indexes")
    history, realtime = f"{run}/{market.historical_index}", f"{run}/{market.realtime_index}"
    latest = load_archive(spark, data_dir).agg(F.coalesce(F.max(F.unix_micros("kafka_ts")), F.lit(0))).first()[0]
    load_ranking(weekly_ranking_backfill(spark, data_dir, market), latest, history)
    await_done(start_tick_load(stream_table(spark, data_dir, "tick_messages"), realtime, f"{run}/checkpoint", "ticks", None, market))
    found = [find_documents(spark, path).select(F.lit(index).alias("index"), "document")
             for index, path in ((market.historical_index, history), (market.realtime_index, realtime))]
    return found[0].unionByName(found[1])
