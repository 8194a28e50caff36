"""Triggers, micro-batch fan-out and idempotent per-batch sinks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickstack.sources.archive import ARCHIVE_JSON_OPTIONS
from tickstack.sources.files import children

BatchSink = Callable[[DataFrame, int], None]


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger`` is a processing-time interval such as "1 minute", or None to process what is
    available and stop."""
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def await_done(query: StreamingQuery) -> StreamingQuery:
    """Blocks until a run-until-caught-up query finishes; re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def fan_out(sinks: Sequence[BatchSink]) -> BatchSink:
    """One micro-batch handler feeding several sinks from a single read of the source: the
    batch is persisted once and written to each sink in turn."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return handle


def console_sink(rows: int = 20) -> BatchSink:
    """Prints the first rows of each micro-batch and how many it has, like the console sink."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-------- batch {batch_id}: {batch.count()} rows, at most {rows} shown --------")
        batch.show(rows, truncate=False)

    return show


def table_sink(path: str) -> BatchSink:
    """Writes each micro-batch as parquet under ``path/batch_id=N``; a retried batch replaces
    its own folder, so the output stays exactly-once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def _numbered(spark, path: str, prefix: str) -> dict[int, tuple[str, bool]]:
    """Folder and completeness of every ``<prefix>N`` under ``path`` by N; a name may go on after a dash.
    A complete folder goes before an incomplete one of the same N."""
    found: dict[int, tuple[str, bool]] = {}
    for name, complete in children(spark, path).items():
        number = name.removeprefix(prefix).partition("-")[0]
        if name.startswith(prefix) and number.isdigit() and (complete or int(number) not in found):
            found[int(number)] = (f"{path}/{name}", complete)
    return dict(sorted(found.items()))


def _load(spark, folders: list[str], schema, fmt: str) -> DataFrame:
    options = ARCHIVE_JSON_OPTIONS if fmt == "json" else {}
    if not folders:
        return spark.createDataFrame([], schema)
    # Each folder is a root of its own: its name adds no column.
    return spark.read.schema(schema).format(fmt).options(**options).option("recursiveFileLookup", "true").load(folders)


def read_batches(spark, path: str, schema, after: int = -1, fmt: str = "parquet") -> DataFrame:
    """All complete micro-batches that a per-batch sink wrote with ids greater than ``after``."""
    batches = _numbered(spark, path.rstrip("/"), "batch_id=")
    return _load(spark, [folder for n, (folder, complete) in batches.items() if complete and n > after], schema, fmt)


def _compacted(spark, path: str) -> tuple[int, str | None]:
    """The newest complete compaction: the last batch it covers, and its folder."""
    done = [(n, folder) for n, (folder, complete) in _numbered(spark, f"{path}/_compacted", "upto=").items() if complete]
    return done[-1] if done else (-1, None)


def read_resolved(spark, path: str, schema, resolve: Callable[[DataFrame], DataFrame], fmt: str = "parquet") -> DataFrame:
    """The resolved state of a per-batch store: the newest compacted state, if any, plus the
    batches written after it, resolved together.  What a broken-off write has left is not read."""
    path = path.rstrip("/")
    upto, folder = _compacted(spark, path)
    newer = read_batches(spark, path, schema, upto, fmt)
    return resolve(_load(spark, [folder], schema, fmt).unionByName(newer) if folder else newer)


def compact(spark, path: str, schema, resolve: Callable[[DataFrame], DataFrame], fmt: str = "parquet") -> int | None:
    """Writes the resolved state of the batches up to N to a folder of ``_compacted``, so later reads scan
    that state and newer batches only.  N is the last batch before any that is still being written.
    Nothing is deleted, and a compaction that broke off is simply made again.  Returns N, or None
    when there is no complete batch."""
    path = path.rstrip("/")
    upto = -1
    for n, (_, complete) in _numbered(spark, path, "batch_id=").items():
        if not complete:
            break
        upto = n
    before, folder = _compacted(spark, path)
    if upto <= before:
        return before if folder else None
    batches = [name for n, (name, _) in _numbered(spark, path, "batch_id=").items() if before < n <= upto]
    state = resolve(_load(spark, [folder] if folder else [], schema, fmt).unionByName(_load(spark, batches, schema, fmt)))
    writer = state.select(*schema.fieldNames()).write.format(fmt).options(**(ARCHIVE_JSON_OPTIONS if fmt == "json" else {}))
    writer.save(f"{path}/_compacted/upto={upto}-{uuid.uuid4().hex}")
    return upto
