"""Row-count reports and start-up checks of the ranking job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Two rows (stage, rows): the number of raw rows and of clean rows."""
    def count(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")

    return count(raw, "raw").unionByName(count(clean, "clean"))


def ticker_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """(stage, ticker, rows): rows per ticker (null is one ticker) in each stage."""
    def count(df: DataFrame, stage: str) -> DataFrame:
        return df.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), "ticker", "rows"
        )

    return count(raw, "raw").unionByName(count(clean, "clean"))


def first_tickers(counts: DataFrame, n: int = 50) -> DataFrame:
    """Per stage, the ``n`` first tickers in ascending byte order (null first) with their
    counts: a top-n that each task pre-selects before the merge."""
    stages = [
        counts.filter(F.col("stage") == s).orderBy(F.col("ticker").asc_nulls_first()).limit(n)
        for s in ("raw", "clean")
    ]
    return stages[0].unionByName(stages[1])


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` arbitrary rows, a start-up check."""
    return df.limit(n)


def has_rows(df: DataFrame) -> DataFrame:
    """One row: whether ``df`` holds any row; reads at most one row and never fails on empty input."""
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows"))
