"""Ranking documents that bars delivered after the weekly run have made out of date.

Each week is ranked once, on the Monday after it.  A bar that reaches the archive later changes its own
document, and through the ranks possibly those of every other bar of its day.  Both states of a bar, that
of the run and today's, come from one pass over the archive; only documents that differ are listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.functions.prices import daily_change, daily_pct_change
from tickstack.functions.times import bar_event_time, utc_date, week_start
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.operators.dedup import BAR_KEY, BAR_PREFERENCE
from tickstack.operators.ranking import rank_desc
from tickstack.plans.bars import load_archive
from tickstack.schemas import RANKING_COLUMNS
from tickstack.sinks.index import BulkIndexWriter, FolderTransport, index_actions
from tickstack.workspace import run_dir

#: When a week is ranked: hours after the end of its Sunday, in UTC.
RUN_HOUR = 1
#: Prices that differ by no more than this are the same.
TOLERANCE = 0.01
PRICES = ("open", "high", "low", "close")


def run_instant(week: Column) -> Column:
    """When the week that begins on Monday ``week`` was ranked, as microseconds since the epoch."""
    return ((F.unix_date(week) + 7) * 24 + RUN_HOUR).cast("long") * 3_600_000_000


def compared_rankings(bars: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """One row per bar of the archive: its key and dates, and as structs ``new`` and ``old`` what the
    ranking holds today and what it held after the weekly run (null if the bar came later)."""
    day = utc_date(bar_event_time("time"))
    bar = F.struct(*BAR_PREFERENCE)
    in_time = F.unix_micros("kafka_ts") <= run_instant(week_start(day))
    states = (bars.filter(F.weekday(day) <= 5).groupBy(*BAR_KEY)
              .agg(F.max(bar).alias("new"), F.max(F.when(in_time, bar)).alias("old"))
              .withColumns({"event_time": bar_event_time("time"), "date_only": day, "week_start": week_start(day),
                            "in_run": F.col("old").isNotNull()}))
    for state, within in (("new", ["date_only"]), ("old", ["date_only", "in_run"])):
        change = daily_pct_change(f"{state}.close", f"{state}.open", market)
        states = rank_desc(states.withColumn(f"{state}_pct_change", change), within, f"{state}_pct_change", f"{state}_rank")
    return states.withColumn("old_rank", F.when(F.col("in_run"), F.col("old_rank")))


def out_of_date(states: DataFrame) -> DataFrame:
    """Those of ``compared_rankings`` whose document has changed or is missing in the index."""
    def moved(name: str) -> Column:
        new, old = F.col(f"new.{name}"), F.col(f"old.{name}")
        return F.coalesce(F.abs(new - old) > TOLERANCE, new.isNull() != old.isNull())

    changed = ~F.col("in_run") | ~F.col("new.volume").eqNullSafe(F.col("old.volume"))
    for name in PRICES:
        changed |= moved(name)
    for name in ("pct_change", "rank"):
        changed |= ~F.col(f"new_{name}").eqNullSafe(F.col(f"old_{name}"))
    return states.filter(changed)


def new_documents(stale: DataFrame) -> DataFrame:
    """The rows of today's weekly ranking for ``stale`` bars."""
    rows = stale.select(*BAR_KEY, "new.*", "event_time", "date_only", F.col("new_pct_change").alias("daily_pct_change"),
                        F.col("new_rank").alias("rank_in_day"))
    return rows.withColumn("daily_change", daily_change()).select(*RANKING_COLUMNS)


def index_stale_rankings(bars: DataFrame, writer: BulkIndexWriter, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Lists out-of-date documents with their old and new values, and indexes the new ones under the same
    ids, so that they replace the old ones."""
    found = f"{run_dir(bars.sparkSession, 'stale_rankings')}/found"
    out_of_date(compared_rankings(bars, market)).write.parquet(found)
    stale = bars.sparkSession.read.parquet(found)
    writer.write(index_actions(new_documents(stale), market.historical_index, id_cols=list(BAR_KEY)))
    return stale.select(
        *BAR_KEY, "date_only", "week_start", F.col("old.close").alias("old_close"), F.col("new.close").alias("new_close"),
        "old_pct_change", "new_pct_change", "old_rank", "new_rank")


def stale_rankings(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET, index: str | None = None) -> DataFrame:
    """The archive's out-of-date ranking documents, indexed again into the folder ``index`` (by default a
    new one of this run)."""
    transport = FolderTransport(index or f"{run_dir(spark, 'stale_rankings')}/index")
    return index_stale_rankings(load_archive(spark, data_dir), BulkIndexWriter(transport), market)
