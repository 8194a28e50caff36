"""Helpers that the corpus operators share: per-document Python work and cut lineage."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickstack.workspace import shared_dir

#: Documents turned into Python strings at a time, which bounds a worker's memory.
SLICE = 256
#: Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\v\f\r"


def map_texts(docs: DataFrame, fields: str, start: Callable[[], Callable[[list], list]],
              keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` plus computed ``fields`` (DDL) for every row of ``docs``.  ``start`` runs once per
    task and returns the function that maps a list of texts (None for null) to a list of tuples,
    one for each text.  Columns of ``docs`` that are not named here take no part, so none clash."""
    rows = docs.select(*keep, docs[text].alias("_text"))
    added = StructType.fromDDL(fields)
    types = [f.type for f in to_arrow_schema(added)]

    def run(batches):
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                found = work(part.column(len(keep)).to_pylist())
                columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(keep)], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                    names=[*keep, *added.names])

    return rows.mapInArrow(run, StructType([*rows.schema.fields[: len(keep)], *added.fields]))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so that what builds on it neither
    repeats the work nor depends on one executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
