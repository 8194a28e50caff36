"""A search index as a Spark data source, in which a load becomes visible as a whole or not at all.

``spark.dataSource.register(SearchIndex)`` makes the format ``search_index`` known.  Rows are documents: an ``id``, a
``version`` that sorts as text, and the ``document`` as JSON.  Every task writes a file of its own.  Only when all tasks
have succeeded does the commit list their files under the load's name, and readers see listed files alone.  So
what a failed load or a repeated task leaves behind is never found, and a load or micro-batch that runs again
takes the place of its first run.  ``find_documents`` gives the newest version of each document, as a search does.

Options: ``path`` is the index's folder, ``load`` the name of a batch load or of a stream (by default a new one).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, DataSourceStreamArrowWriter, InputPartition, WriterCommitMessage,
)

from tickstack.operators.dedup import keep_greatest

FORMAT = "search_index"
DOCUMENTS = "id string, version string, document string"


@dataclass
class Written(WriterCommitMessage):
    """The file that a task has written."""
    name: str


class Loads:
    """The loads of the index at ``path``, on any file system that pyarrow can open."""

    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        self.load = options.get("load") or uuid.uuid4().hex

    def opened(self, folder: str) -> tuple[fs.FileSystem, str]:
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(f"{root}/{folder}", recursive=True)
        return system, f"{root}/{folder}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = self.opened("files")
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            writer = writer or pq.ParquetWriter(f"{folder}/{name}", batch.schema, filesystem=system)
            writer.write_batch(batch)
        if writer:
            writer.close()
        return Written(name if writer else "")

    def list_files(self, messages: list[Written | None], load: str) -> None:
        """Makes the files visible as ``load``, in one step."""
        system, folder = self.opened("loads")
        draft = f"{folder}/.{uuid.uuid4().hex}"
        with system.open_output_stream(draft) as out:
            out.write(json.dumps([m.name for m in messages if m and m.name]).encode())
        system.move(draft, f"{folder}/{load}.json")

    def visible(self) -> list[str]:
        system, folder = self.opened("loads")
        found = []
        for entry in system.get_file_info(fs.FileSelector(folder)):
            if entry.base_name.endswith(".json") and not entry.base_name.startswith("."):
                with system.open_input_stream(entry.path) as listed:
                    found += json.loads(listed.read())
        return found


class BatchWriter(Loads, DataSourceArrowWriter):
    def commit(self, messages: list[Written | None]) -> None:
        self.list_files(messages, self.load)


class StreamWriter(Loads, DataSourceStreamArrowWriter):
    def commit(self, messages: list[Written | None], batchId: int) -> None:
        self.list_files(messages, f"{self.load}-{batchId}")


class Reader(Loads, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return [InputPartition(name) for name in self.visible()] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value:
            system, folder = self.opened("files")
            with system.open_input_file(f"{folder}/{partition.value}") as source:
                yield from pq.ParquetFile(source).iter_batches()


class SearchIndex(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return DOCUMENTS

    def reader(self, schema) -> Reader:
        return Reader(self.options)

    def writer(self, schema, overwrite: bool) -> BatchWriter:
        return BatchWriter(self.options)

    def streamWriter(self, schema, overwrite: bool) -> StreamWriter:
        return StreamWriter(self.options)


def find_documents(spark: SparkSession, path: str) -> DataFrame:
    """(id, document): the newest version of every document in the index at ``path``."""
    spark.dataSource.register(SearchIndex)
    return keep_greatest(spark.read.format(FORMAT).load(path), ["id"], ["version"]).select("id", "document")
