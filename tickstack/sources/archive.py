"""The append-only bar archive.

Every write, a stream's micro-batch or a batch backfill, is a load: a folder ``load=<name>`` of its
own with one folder per bar date.  A retried micro-batch replaces its own load and touches no
other.  Readers take every load that is complete, whoever wrote it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstack.schemas import ARCHIVE
from tickstack.sources.files import children, is_file

# Partition column of a load: the yyyy-MM-dd that begins a bar's time.
DATE_PARTITION = "bar_date"

# JSON lines keep instants to the microsecond, in UTC, so the archive reads back exactly.
ARCHIVE_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def partition_date(time: Column | str = "time") -> Column:
    """Partition value of a bar: the date text its time begins with, null for any other time.
    Every time that parses to a date starts with that date, so pruning on it loses no row."""
    t = F.col(time) if isinstance(time, str) else time
    return F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(t, 1, 10))


def _read(spark: SparkSession, path: str, folders: list[str], fmt: str, options: dict, dates) -> DataFrame:
    """The rows of ``folders`` of the archive at ``path``; partition values are compared as text, so a
    date that no calendar has is only another value."""
    dated = any(name.startswith(("load=", f"{DATE_PARTITION}=")) for name in folders)
    schema = T.StructType(ARCHIVE.fields + [T.StructField(DATE_PARTITION, T.StringType())] * dated)
    rows = spark.read.schema(schema).format(fmt).options(**options).option("basePath", path).load([f"{path}/{n}" for n in folders])
    if dated and dates is not None:
        rows = rows.filter(F.col(DATE_PARTITION).between(dates[0].isoformat(), dates[1].isoformat()))
    return rows.select(*ARCHIVE.fieldNames())


def read_archive(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
    dates: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """The archive at ``path`` with its declared schema, as parquet or JSON lines: every complete
    load, and rows that other writers left beside the loads.  With ``dates``, folders of other bar
    dates are skipped where the layout has them.  A missing or empty archive gives an empty frame
    with the full schema; other errors propagate."""
    options = (ARCHIVE_JSON_OPTIONS if fmt == "json" else {}) if options is None else options
    path = path.rstrip("/")
    if is_file(spark, path):
        return spark.read.schema(ARCHIVE).format(fmt).options(**options).load(path)
    found = children(spark, path)
    loads = [name for name, complete in found.items() if name.startswith("load=") and complete]
    others = [name for name in found if not name.startswith("load=")]
    parts = [_read(spark, path, names, fmt, options, dates) for names in (loads, others) if names]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ARCHIVE)
