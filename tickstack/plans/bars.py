"""Jobs over the bar archive: dedup, returns, the weekly ranking and its reports.

The weekly ranking reads the archive with a declared schema, keeps last week's bars (the
filter runs before the dedup shuffle: a bar's date depends only on its key ``time``), keeps
the newest delivery of each (ticker, time), adds returns and ranks each day's bars.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstack.functions.times import bar_event_time, last_week_range, time_text_between, utc_date
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.operators import dedup as dd
from tickstack.operators import ranking as rk
from tickstack.operators import reports as rp
from tickstack.operators.messages import filter_ticker
from tickstack.operators.universe import restrict_to_universe
from tickstack.plans.defaults import AS_OF, PREVIEW_ROWS, REPORT_ROWS, SAMPLE_SYMBOL
from tickstack.schemas import ARCHIVE, RANKING_COLUMNS
from tickstack.sinks.index import BulkIndexWriter, FolderTransport, HttpTransport, index_actions
from tickstack.sources.archive import read_archive
from tickstack.sources.files import table_path
from tickstack.sources.tables import read_table

ARCHIVE_COLUMNS = tuple(ARCHIVE.fieldNames())


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar archive of ``data_dir`` with its declared schema."""
    return read_archive(spark, table_path(data_dir, "bar_archive"))


def week_bars(bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Bars whose time parses exactly as yyyy-MM-dd HH:mm:ss to a date in [start, end].  The
    text range goes first so it is pushed to the scan."""
    return bars.filter(time_text_between("time", start, end)).filter(
        utc_date(bar_event_time("time")).between(start, end)
    )


def ranked(bars: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Deduplicated bars with event time, returns and rank within their day."""
    return (
        bars.transform(rk.with_bar_time)
        .transform(rk.with_returns, market)
        .transform(rk.rank_in_day)
        .select(*RANKING_COLUMNS)
    )


def rank_last_week(bars: DataFrame, as_of: str | dt.date = AS_OF, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The weekly ranking of archive-shaped ``bars`` for run date ``as_of``."""
    start, end = last_week_range(as_of)
    return ranked(dd.dedup_bars(week_bars(bars, start, end)), market)


def universe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows of members of the tracked index, unchanged, repeats kept."""
    return restrict_to_universe(load_archive(spark, data_dir), read_table(spark, data_dir, "universe"))


def dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole archive reduced to one bar per (ticker, time), the newest delivery winning."""
    return dd.dedup_bars(load_archive(spark, data_dir))


def bar_returns(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Every deduplicated bar with event time, trading date, daily change and percentage change."""
    return (
        dd.dedup_bars(load_archive(spark, data_dir))
        .transform(rk.with_bar_time)
        .transform(rk.with_returns, market)
        .select(*ARCHIVE_COLUMNS, "event_time", "date_only", "daily_change", "daily_pct_change")
    )


def weekly_ranking(spark: SparkSession, data_dir: str, as_of: str = AS_OF, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Last week's deduplicated bars ranked by percentage change within each day."""
    return rank_last_week(load_archive(spark, data_dir), as_of, market)


def weekly_ranking_universe(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """The weekly ranking of index members only, ranks computed among members."""
    members = restrict_to_universe(load_archive(spark, data_dir), read_table(spark, data_dir, "universe"))
    return rank_last_week(members, as_of, market)


def week_dated_bars(bars: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Deduplicated bars of all weeks with event time, returns and ``week_start``; Sundays and unparsable
    times drop, before the dedup shuffle (a bar's date depends only on its key)."""
    dated = bars.filter(F.weekday(utc_date(bar_event_time("time"))) <= 5)
    return dd.dedup_bars(dated).transform(rk.with_bar_time).transform(rk.with_returns, market).transform(rk.with_week_start)


def weekly_ranking_backfill(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The weekly ranking of every week in the archive at once, with each bar's ``week_start``."""
    bars = week_dated_bars(load_archive(spark, data_dir), market)
    return bars.transform(rk.rank_in_day).select(*RANKING_COLUMNS, "week_start")


def weekly_ranking_backfill_members(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The ranking of every week among the symbols that were index members on each date."""
    bars = week_dated_bars(load_archive(spark, data_dir), market)
    periods = read_table(spark, data_dir, "index_membership").select(F.col("ticker").alias("_member"), "start_date", "end_date")
    member = (F.col("ticker") == F.col("_member")) & (F.col("date_only") >= F.col("start_date")) & (
        F.col("end_date").isNull() | (F.col("date_only") <= F.col("end_date")))
    return bars.join(periods, member, "left_semi").transform(rk.rank_in_day).select(*RANKING_COLUMNS, "week_start")


def weekly_ranking_trend(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Each symbol's rank in each week, by its mean daily rank, and the change from the week before."""
    ranked_days = weekly_ranking_backfill(spark, data_dir, market).filter(F.col("ticker").isNotNull())
    weeks = ranked_days.groupBy("ticker", "week_start").agg(F.count(F.lit(1)).alias("bars"), F.avg("rank_in_day").alias("avg_rank"))
    weeks = weeks.withColumn("week_rank", F.rank().over(Window.partitionBy("week_start").orderBy("avg_rank")))
    own = Window.partitionBy("ticker").orderBy("week_start")
    follows = F.date_sub("week_start", 7) == F.lag("week_start").over(own)
    return weeks.withColumn("prev_week_rank", F.when(follows, F.lag("week_rank").over(own))).withColumn(
        "rank_change", F.col("prev_week_rank") - F.col("week_rank"))


def bar_indicators(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Chart data of every symbol and day: return against the previous close, 5- and 20-bar moving
    averages, 20-bar volatility of the returns and the distance from the highest close so far."""
    known = bar_returns(spark, data_dir, market).select("ticker", "date_only", "time", "close").dropna()
    bars = dd.keep_greatest(known, ["ticker", "date_only"], ["time"]).drop("time")
    own = Window.partitionBy("ticker").orderBy("date_only")
    last = lambda n: own.rowsBetween(1 - n, 0)
    full = lambda value, column, n: F.when(F.count(column).over(last(n)) == n, value(column).over(last(n)))
    peak = F.max("close").over(own.rowsBetween(Window.unboundedPreceding, 0))
    bars = bars.withColumn("prev_close", F.lag("close").over(own))
    return (
        bars.withColumn("return_pct", F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close")) * 100)
        .withColumns({"ma_5": full(F.avg, "close", 5), "ma_20": full(F.avg, "close", 20),
                      "volatility_20": full(F.stddev_samp, "return_pct", 20),
                      "drawdown_pct": F.try_divide(F.col("close") - peak, peak) * 100})
    )


def symbol_week_bars(spark: SparkSession, data_dir: str, symbol: str = SAMPLE_SYMBOL, as_of: str = AS_OF) -> DataFrame:
    """One symbol's rows of the weekly ranking, ranks taken from the full ranking."""
    return filter_ticker(weekly_ranking(spark, data_dir, as_of), symbol)


def clean_bars(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The archive after cleaning: last week's deduplicated bars, as many as the ranking has rows."""
    return dd.dedup_bars(week_bars(load_archive(spark, data_dir), *last_week_range(as_of)))


def row_counts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Archive rows before cleaning and after dedup plus the week filter."""
    return rp.row_counts(load_archive(spark, data_dir), clean_bars(spark, data_dir, as_of))


def ticker_counts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Rows per symbol before and after cleaning."""
    return rp.ticker_counts(load_archive(spark, data_dir), clean_bars(spark, data_dir, as_of))


def sorted_ticker_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF, n: int = REPORT_ROWS) -> DataFrame:
    """The first ``n`` symbols of each stage in symbol order with their counts."""
    return rp.first_tickers(ticker_counts(spark, data_dir, as_of), n)


def archive_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """A few arbitrary archive rows."""
    return rp.preview(load_archive(spark, data_dir), n)


def archive_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the archive holds any row."""
    return rp.has_rows(load_archive(spark, data_dir))


def bulk_index_lines(spark: SparkSession, data_dir: str, as_of: str = AS_OF, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The bulk-index action and document of every weekly ranking row."""
    return index_actions(weekly_ranking(spark, data_dir, as_of, market), market.historical_index)


def ranking_documents(spark: SparkSession, data_dir: str, as_of: str = AS_OF, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Weekly ranking documents with an id that depends only on (ticker, time)."""
    ranking = weekly_ranking(spark, data_dir, as_of, market)
    docs = index_actions(ranking, market.historical_index, id_cols=["ticker", "time"], keep=["ticker", "time"])
    return docs.select("_id", "ticker", "time", "document")


def index_ranking(writer: BulkIndexWriter, market: Market = DEFAULT_MARKET) -> Callable[[DataFrame], None]:
    """An index write for ``run_weekly_ranking``: ranking documents with ids from (ticker,
    time) into the historical index, so a rerun overwrites instead of adding copies."""
    def write(ranking: DataFrame) -> None:
        writer.write(index_actions(ranking, market.historical_index, id_cols=["ticker", "time"]))

    return write


def run_weekly_ranking(
    spark: SparkSession,
    archive_path: str,
    as_of: str = AS_OF,
    write_index: Callable[[DataFrame], None] | None = None,
    report: Callable[[str, DataFrame], None] | None = None,
    fmt: str = "parquet",
    market: Market = DEFAULT_MARKET,
    sample_symbol: str = SAMPLE_SYMBOL,
) -> DataFrame:
    """The ranking job end to end: read the archive, skip work when it is empty, report row
    counts raw and clean, the first symbols' counts and one sample symbol's ranked rows, rank,
    and hand the ranking to ``write_index`` (for instance a
    ``BulkIndexWriter`` over ``index_actions``).  The ranking reads only the week's partitions
    of a date-partitioned archive; the raw counts cover the whole archive.  The ranking is
    persisted for its several consumers and returned."""
    archive = read_archive(spark, archive_path, fmt)
    ranking = rank_last_week(read_archive(spark, archive_path, fmt, dates=last_week_range(as_of)), as_of, market)
    if archive.isEmpty():
        return ranking
    ranking = ranking.persist()
    if report:
        report("row_counts", rp.row_counts(archive, ranking))
        report("sorted_ticker_report", rp.first_tickers(rp.ticker_counts(archive, ranking), REPORT_ROWS))
        report("symbol_week_bars", filter_ticker(ranking, sample_symbol))
    if write_index:
        write_index(ranking)
    return ranking


def run_ranking_on_tables(spark: SparkSession, data_dir: str, index: str, as_of: str = AS_OF, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The ranking job with its printed reports, indexing into ``index``: the address of a search index,
    or a folder that stores the requests."""
    transport = HttpTransport(index) if index.startswith(("http://", "https://")) else FolderTransport(index)

    def show(name: str, table: DataFrame) -> None:
        print(name)
        table.show(2 * REPORT_ROWS, truncate=False)

    return run_weekly_ranking(spark, table_path(data_dir, "bar_archive"), as_of, index_ranking(BulkIndexWriter(transport), market), show, market=market)
