"""The landed tables: trades, daily quotes, message topics, the bar archive and the universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.functions.times import quote_instant, time_text_between, utc_date
from tickstack.schemas import TABLES
from tickstack.sources.files import FILES_PER_BATCH, read_parquet, stream_parquet, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` with its declared schema (no inference scan)."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Table ``name`` of ``data_dir`` read as a file stream (see ``stream_parquet``)."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name], max_files_per_trigger)


def quotes_in_range(quotes: DataFrame, start, end) -> DataFrame:
    """Landed daily quotes whose time (yyyy-MM-dd or yyyy-MM-dd HH:mm:ss) falls on a date in
    [start, end]; null or other times drop.  Rows are returned unchanged.  A text range on the
    time goes first so the scan can skip row groups outside the dates."""
    return quotes.filter(time_text_between("time", start, end)).filter(
        utc_date(quote_instant("time")).between(F.lit(start), F.lit(end))
    )
