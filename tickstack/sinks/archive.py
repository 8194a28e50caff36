"""Writing archive rows: a load at a time, and an archive rewritten into fewer files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickstack.schemas import ARCHIVE
from tickstack.sources.archive import ARCHIVE_JSON_OPTIONS, DATE_PARTITION, partition_date, read_archive
from tickstack.sources.files import path_exists


def write_archive(rows: DataFrame, path: str, fmt: str = "parquet", load: str | None = None) -> None:
    """Adds archive-shaped rows to the archive at ``path`` as one load.  Writing a load of the same
    name again replaces it; without a name each call adds a new one.  Rows are gathered by date first,
    large dates in several files, so that a date doesn't get a file from every task."""
    dated = rows.select(*ARCHIVE.fieldNames()).withColumn(DATE_PARTITION, partition_date("time")).hint("rebalance", DATE_PARTITION)
    writer = dated.write.mode("overwrite" if load else "errorifexists").format(fmt).partitionBy(DATE_PARTITION)
    if fmt == "json":
        writer = writer.options(**ARCHIVE_JSON_OPTIONS)
    writer.save(f"{path.rstrip('/')}/load={load or uuid.uuid4().hex}")


def rewrite_archive(
    spark: SparkSession, source: str, target: str, source_fmt: str = "json", target_fmt: str = "parquet"
) -> None:
    """Copies the archive at ``source`` into a new archive at ``target`` as a single load, for instance
    to turn many small loads into few files.  The target must not exist yet."""
    if path_exists(spark, target):
        raise FileExistsError(target)
    write_archive(read_archive(spark, source, source_fmt), target, target_fmt)
