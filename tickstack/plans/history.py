"""What the archive knew, and when: versions of every bar, a ranking kept up to date run by run, and faulty
bars set aside."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstack.functions.times import bar_event_time, last_week_range, time_text_between, utc_date
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.operators.dedup import BAR_KEY, BAR_PREFERENCE, keep_greatest
from tickstack.operators.ranking import rank_in_day
from tickstack.plans.bars import ARCHIVE_COLUMNS, load_archive, ranked, week_bars, week_dated_bars
from tickstack.plans.defaults import AS_OF
from tickstack.plans.late_bars import RUN_HOUR, TOLERANCE
from tickstack.schemas import ARCHIVE, DT, RANKING_COLUMNS, TS, D, I
from tickstack.sinks.archive import write_archive
from tickstack.sources.files import children
from tickstack.workspace import run_dir

VERSIONS = T.StructType(ARCHIVE.fields + [T.StructField("known_until", TS)])


def versions_of(bars: DataFrame) -> DataFrame:
    """Every version of each bar: what arrived at one instant, and until when it was the latest."""
    arrivals = keep_greatest(bars.select(*ARCHIVE_COLUMNS), [*BAR_KEY, "kafka_ts"], BAR_PREFERENCE[1:])
    following = F.lead("kafka_ts").over(Window.partitionBy(*BAR_KEY).orderBy("kafka_ts"))
    return arrivals.withColumn("known_until", following)


def known_at(versions: DataFrame, instant: Column | dt.datetime) -> DataFrame:
    """The deduplicated archive as it was at ``instant``."""
    return versions.where((F.col("kafka_ts") <= instant) & (F.col("known_until").isNull() | (F.col("known_until") > instant)))


def ranking_as_known(versions: DataFrame, instant: Column | dt.datetime, as_of: str | dt.date = AS_OF, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The weekly ranking for run date ``as_of`` as a run at ``instant`` would have made it."""
    return ranked(week_bars(known_at(versions, instant), *last_week_range(as_of)).select(*ARCHIVE_COLUMNS), market)


def archive_versions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stores every version of each archived bar as a table at ``path`` (by default a new one of this run) and
    returns it."""
    path = path or f"{run_dir(spark, 'archive_versions')}/versions"
    versions_of(load_archive(spark, data_dir)).write.parquet(path)
    return spark.read.schema(VERSIONS).parquet(path)


RANKED = T.StructType([
    *(f for f in ARCHIVE.fields), T.StructField("event_time", TS), T.StructField("daily_change", D), T.StructField("daily_pct_change", D),
    T.StructField("rank_in_day", I), T.StructField("week_start", DT), T.StructField("ranked_at", TS), T.StructField("date_only", DT)])


def run_after(ts: Column | str) -> Column:
    """The first weekly run at or after an instant, in microseconds since the epoch: Mondays at the run's hour."""
    hour, week = 3_600_000_000, 7 * 24 * 3_600_000_000
    first = (4 * 24 + RUN_HOUR) * hour  # the first Monday after the epoch, a Thursday
    return (F.ceil((F.unix_micros(ts) - first) / week) * week + first).cast("long")


def taken_up(spark: SparkSession, store: str) -> int | None:
    """Up to which arrival the stored ranking has taken up rows, in microseconds since the epoch."""
    marks = [int(name.removeprefix("upto=")) for name, complete in children(spark, f"{store}/marks").items() if complete]
    return max(marks, default=None)


def update_ranking(bars: DataFrame, store: str, run: int, market: Market = DEFAULT_MARKET) -> None:
    """One run at instant ``run`` (microseconds since the epoch) over archive ``bars``: ranks again the dates of rows that
    arrived since the last run, and replaces what ``store`` holds of them.  Other dates keep their files.  The mark
    of what is taken up is written last, so a run that failed is simply made again."""
    spark = bars.sparkSession
    before, arrival = taken_up(spark, store), F.unix_micros("kafka_ts")
    known = bars.where(arrival <= run)
    day = utc_date(bar_event_time("time"))
    new = known.where(arrival > before) if before is not None else known
    touched = new.where(F.weekday(day) <= 5).select(day.alias("_date")).distinct()
    first, last = touched.agg(F.min("_date"), F.max("_date")).first()
    if first is not None:
        # The range of dates reaches the scan; the dates themselves are at most as many as the calendar has.
        again = known.where(time_text_between("time", first, last)).withColumn("_day", day)
        again = again.join(touched, F.col("_day") == F.col("_date"), "left_semi").drop("_day")
        ranking = week_dated_bars(again, market).transform(rank_in_day).withColumn("ranked_at", F.timestamp_micros(F.lit(run)))
        (ranking.select(*RANKED.fieldNames()).hint("rebalance", "date_only").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date_only").parquet(f"{store}/ranking"))
    if before is None or run > before:
        touched.agg(F.count(F.lit(1)).alias("dates")).write.mode("overwrite").parquet(f"{store}/marks/upto={run}")


def read_ranking(spark: SparkSession, store: str) -> DataFrame:
    """The ranking as ``update_ranking`` has left it."""
    stored = children(spark, store)
    rows = spark.read.schema(RANKED).parquet(f"{store}/ranking") if "ranking" in stored else spark.createDataFrame([], RANKED)
    return rows.select(*RANKING_COLUMNS, "week_start", "ranked_at")


def incremental_ranking(spark: SparkSession, data_dir: str, store: str | None = None, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Takes up the archive in order of arrival, one weekly run after the other, and returns the stored ranking.
    Runs that a ``store`` has seen already are not made again."""
    store = store or run_dir(spark, "incremental_ranking")
    bars = load_archive(spark, data_dir)
    before = taken_up(spark, store)
    # One value for each week of the archive.
    runs = sorted(r[0] for r in bars.select(run_after("kafka_ts")).distinct().collect())
    for run in runs:
        if before is None or run > before:
            update_ranking(bars, store, run, market)
    return read_ranking(spark, store)


def faults(tolerance: float = TOLERANCE) -> Column:
    """The faults of an archived bar by name, in fixed order."""
    prices = {c: F.col(c) for c in ("open", "high", "low", "close")}
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    bad_price, bad_range = F.lit(False), F.lit(False)
    for price in prices.values():
        bad_price |= ~finite(price) | (price <= 0)
    for high, low in (("high", "open"), ("high", "low"), ("high", "close"), ("open", "low"), ("close", "low")):
        high, low = prices[high], prices[low]
        bad_range |= finite(high) & finite(low) & (low - high > tolerance)
    found = {
        "ticker": F.col("ticker").isNull() | (F.trim("ticker") == ""),
        "time": bar_event_time("time").isNull(),
        "price": bad_price,
        "range": bad_range,
        "volume": F.col("volume").isNull() | (F.col("volume") < 0),
    }
    return F.array_compact(F.array(*(F.when(F.coalesce(test, F.lit(False)), name) for name, test in found.items())))


def bar_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Splits the archive into faulty rows, with their reasons, and an archive of the sound ones, both under ``path``
    (by default a new folder of this run); returns the faulty rows."""
    path = path or run_dir(spark, "bar_quarantine")
    checked = load_archive(spark, data_dir).withColumn("reasons", faults())
    checked.where(F.size("reasons") > 0).write.parquet(f"{path}/quarantine")
    write_archive(checked.where(F.size("reasons") == 0), f"{path}/archive")
    return spark.read.schema(checked.schema).parquet(f"{path}/quarantine")
