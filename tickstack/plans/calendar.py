"""Jobs that look at daily bars along the trading calendar: the index level, missing bars and price patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstack.functions.times import quote_instant, utc_date, week_start
from tickstack.market import DEFAULT_MARKET, Market
from tickstack.plans.bars import bar_indicators, load_archive
from tickstack.plans.late_bars import TOLERANCE
from tickstack.sources.tables import read_table

#: A fall, a recovery, a second fall and a second recovery, each of two moves or more.
DOUBLE_BOTTOM = (("fall", 2), ("rise", 2), ("fall", 2), ("rise", 2))
MOVES = {"fall": "f", "rise": "r", "flat": "-"}


def member_days(days: DataFrame, periods: DataFrame) -> DataFrame:
    """(ticker, date_only) for every one of ``days`` on which a symbol was a member of the index.  The result holds an
    index's members for each day, and overlapping periods count once."""
    spans = periods.select("ticker", "start_date", "end_date")
    inside = (F.col("date_only") >= F.col("start_date")) & (F.col("end_date").isNull() | (F.col("date_only") <= F.col("end_date")))
    return days.select("date_only").join(spans, inside).select("ticker", "date_only").distinct()


def index_level(bars: DataFrame, periods: DataFrame) -> DataFrame:
    """The equally weighted index of ``bars`` (ticker, date_only, close).  A member without a bar keeps its price, so it
    counts with a return of 0 and only bars need to be compared with the one before."""
    own = Window.partitionBy("ticker").orderBy("date_only")
    moves = bars.withColumn("before", F.lag("close").over(own))
    listed = bars.groupBy(F.col("ticker").alias("_ticker")).agg(F.min("date_only").alias("first_date"))
    days = bars.select("date_only").distinct()
    priced = member_days(days, periods).join(listed, (F.col("ticker") == F.col("_ticker")) & (F.col("first_date") < F.col("date_only")))
    each = priced.select("ticker", "date_only").join(moves, ["ticker", "date_only"], "left")
    change = F.col("close") - F.col("before")
    sums = each.groupBy("date_only").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(change > TOLERANCE).alias("advancers"), F.count_if(change < -TOLERANCE).alias("decliners"),
        F.avg(F.coalesce(F.col("close") / F.col("before") - 1, F.lit(0.0)) * 100).alias("mean_return_pct"))
    # One row for each trading day.
    growth = F.product(F.coalesce(1 + F.col("mean_return_pct") / 100, F.lit(1.0))).over(
        Window.orderBy("date_only").rowsBetween(Window.unboundedPreceding, 0))
    none = {c: F.coalesce(c, F.lit(0)) for c in ("members", "advancers", "decliners")}
    return days.join(sums, "date_only", "left").withColumns(none).withColumn("level", 100 * growth)


def sound_closes(spark: SparkSession, data_dir: str, market: Market) -> DataFrame:
    bars = bar_indicators(spark, data_dir, market).select("ticker", "date_only", "close")
    return bars.where((F.col("close") > 0) & (F.col("close") < float("inf")))


def member_index(spark: SparkSession, data_dir: str, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Daily level of the tracked index with its rising and falling members."""
    return index_level(sound_closes(spark, data_dir, market), read_table(spark, data_dir, "index_membership"))


def trading_days(bars: DataFrame) -> DataFrame:
    """(date_only, number) of the dates on which at least half of the symbols traded that have any of ``bars`` (ticker,
    date_only) in that week, numbered in order."""
    week = week_start("date_only")
    weekly = bars.groupBy(week.alias("_week")).agg(F.count_distinct("ticker").alias("symbols"))
    daily = bars.groupBy("date_only").agg(F.count_distinct("ticker").alias("traded"))
    open_days = daily.join(weekly, week == F.col("_week")).where(2 * F.col("traded") >= F.col("symbols"))
    return open_days.select("date_only", F.row_number().over(Window.orderBy("date_only")).alias("number"))


def gaps(bars: DataFrame, periods: DataFrame) -> DataFrame:
    """Runs of trading days on which a member of the index has none of ``bars`` (ticker, date_only)."""
    bars = bars.dropna().distinct()
    days = trading_days(bars)
    missing = member_days(days, periods).join(bars, ["ticker", "date_only"], "left_anti").join(days, "date_only")
    run = F.col("number") - F.row_number().over(Window.partitionBy("ticker").orderBy("number"))
    return missing.withColumn("_run", run).groupBy("ticker", "_run").agg(
        F.min("date_only").alias("gap_start"), F.max("date_only").alias("gap_end"), F.count(F.lit(1)).alias("missing_days")).drop("_run")


def missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days on which an index member has no bar in the archive, as ranges."""
    bars = load_archive(spark, data_dir).select("ticker", utc_date(quote_instant("time")).alias("date_only"))
    return gaps(bars, read_table(spark, data_dir, "index_membership"))


def find_patterns(bars: DataFrame, pattern: Sequence[tuple[str, int]]) -> DataFrame:
    """(ticker, start_date, ends) for every match of ``pattern``, parts of (move, how many at least), in the daily closes of
    ``bars`` (ticker, date_only, close).  ``ends`` are the last dates of the parts.  Each part takes in all moves that fit,
    and matches share none.  A symbol's moves are one letter a day, searched as a text."""
    change = F.col("close") - F.lag("close").over(Window.partitionBy("ticker").orderBy("date_only"))
    move = F.when(change < -TOLERANCE, MOVES["fall"]).when(change > TOLERANCE, MOVES["rise"]).when(change.isNotNull(), MOVES["flat"])
    parts = [f"{MOVES[kind]}{{{least},}}+" for kind, least in pattern]
    whole = F.lit("".join(parts))
    series = (bars.withColumn("_move", move).dropna(subset=["_move"]).groupBy("ticker")
              .agg(F.array_sort(F.collect_list(F.struct("date_only", "_move"))).alias("_moves"))
              .select("ticker", F.col("_moves.date_only").alias("_dates"), F.array_join("_moves._move", "").alias("_text")))
    total = lambda texts: F.aggregate(texts, F.lit(0), lambda n, text: n + F.length(text))
    found = series.withColumns({"_matches": F.regexp_extract_all("_text", whole, F.lit(0)), "_between": F.split("_text", "".join(parts), -1)})
    each = found.select("*", F.posexplode("_matches").alias("_n", "_match")).withColumn(
        "_start", total(F.slice("_between", F.lit(1), F.col("_n") + 1)) + total(F.slice("_matches", F.lit(1), F.col("_n"))))
    end = lambda k: F.col("_start") + F.length(F.regexp_extract("_match", "^" + "".join(parts[: k + 1]), 0)) - 1
    return each.select("ticker", F.get("_dates", F.col("_start")).alias("start_date"),
                       F.array(*(F.get("_dates", end(k)) for k in range(len(parts)))).alias("ends"))


def price_patterns(spark: SparkSession, data_dir: str, pattern: Sequence[tuple[str, int]] = DOUBLE_BOTTOM, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Every match of a four-part ``pattern``, by default the double bottom, in the daily closes of all symbols."""
    found = find_patterns(bar_indicators(spark, data_dir, market).select("ticker", "date_only", "close"), pattern)
    names = ("low_date", "peak_date", "second_low_date", "end_date")
    return found.select("ticker", "start_date", *(F.get("ends", F.lit(k)).alias(name) for k, name in enumerate(names)))
