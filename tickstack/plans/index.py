"""Writing job results to the search index in bounded bulk requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.market import DEFAULT_MARKET, Market
from tickstack.plans.bars import weekly_ranking
from tickstack.plans.defaults import AS_OF
from tickstack.plans.ticks import realtime_rows
from tickstack.sinks.index import BulkIndexWriter, FolderTransport, index_actions, read_requests
from tickstack.sources.tables import read_table
from tickstack.workspace import run_dir

MAX_REQUEST_BYTES = 5_000_000
MAX_REQUEST_ACTIONS = 500


def index_bulk_writer(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    market: Market = DEFAULT_MARKET,
    max_bytes: int = MAX_REQUEST_BYTES,
    max_actions: int = MAX_REQUEST_ACTIONS,
) -> DataFrame:
    """Indexes the weekly ranking (ids from ticker and time) and every real-time tick row from
    the executors through an offline folder transport, then reads the requests back: one row
    per document with its index, request, position and request size."""
    run = run_dir(spark, "index_bulk_writer")
    jobs = {
        market.historical_index: index_actions(weekly_ranking(spark, data_dir, as_of, market), market.historical_index, id_cols=["ticker", "time"]),
        market.realtime_index: index_actions(realtime_rows(read_table(spark, data_dir, "tick_messages"), market), market.realtime_index),
    }
    out = None
    for index, actions in jobs.items():
        BulkIndexWriter(FolderTransport(f"{run}/{index}"), max_bytes, max_actions).write(actions)
        written = read_requests(spark, f"{run}/{index}").select(F.lit(index).alias("index"), "*")
        out = written if out is None else out.unionByName(written)
    return out
