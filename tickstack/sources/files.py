"""Parquet tables on any Hadoop-compatible file system, read in batch or as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Files that a stream reads in one micro-batch at most.
FILES_PER_BATCH = 200


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def is_file(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isFile()


def children(spark: SparkSession, path: str) -> dict[str, bool]:
    """Name of every visible file and folder directly under ``path``, and whether it is complete: a
    file is, a folder once its writer has left the success marker.  Empty when there is no such folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    found = {}
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if not name.startswith((".", "_")):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found[name] = status.isFile() or fs.exists(marker)
    return found


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """A file stream over ``path``: a folder that receives parquet files, or a single parquet
    file (streamed from its folder through a file-name filter).  A backlog is read in several
    micro-batches of at most ``max_files_per_trigger`` files, or with None in a single one."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)
