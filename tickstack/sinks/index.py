"""Bulk indexing of documents into a search index.

Request lines and their sizes are built with Spark expressions and sent from the executors: each
task takes them in Arrow batches, cuts these into requests bounded in bytes and in actions and
hands each request body to a transport.  A response that reports rejected items
fails the task, so Spark retries it; with ``id_cols`` every document carries a stable ``_id``
and a retried or repeated write replaces documents instead of adding copies.
"""

from __future__ import annotations

import json
import sys
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstack.functions.payloads import document_json, stable_id


class BulkRejected(RuntimeError):
    """The index rejected some items of a bulk request."""


def index_actions(
    df: DataFrame,
    index: str,
    id_cols: Sequence[str] | None = None,
    doc_cols: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    version: str | None = None,
) -> DataFrame:
    """(action, document[, _id]) per row: the bulk action ``{"index": {"_index": ...}}`` and
    the row as a JSON object with null fields omitted.  With ``id_cols`` the action also names
    the document id, a hash of those columns.  ``keep`` columns are carried alongside.  With a
    ``version`` column the index keeps the document of the highest version, whatever the order in
    which they arrive."""
    cols = list(doc_cols or df.columns)
    meta = [F.lit(index).alias("_index")]
    extra = []
    if id_cols:
        df = df.withColumn("_id", stable_id(*id_cols))
        meta.append(F.col("_id"))
        extra.append(F.col("_id"))
    if version:
        meta += [F.col(version).alias("version"), F.lit("external_gte").alias("version_type")]
    action = F.to_json(F.struct(F.struct(*meta).alias("index")))
    return df.select(*extra, *keep, action.alias("action"), document_json(*cols).alias("document"))


def _requests(batches: Iterable[pa.RecordBatch], max_bytes: int, max_actions: int) -> Iterator[tuple[str, int]]:
    """(body, actions) of each request: as many of the batches' ``lines`` (``bytes`` long each) as fit.  One
    that is too long for any request is sent alone."""
    parts: list[str] = []
    size = count = 0
    for batch in batches:
        lines, ends = batch.column("lines"), np.concatenate(([0], np.cumsum(batch.column("bytes").to_numpy())))
        at = 0
        while at < len(lines):
            fits = int(np.searchsorted(ends, ends[at] + max_bytes - size, "right")) - 1
            to = min(max(fits, at + (not count)), at + max_actions - count)
            if to > at:
                parts += lines.slice(at, to - at).to_pylist()
                size, count, at = size + int(ends[to] - ends[at]), count + to - at, to
            if at < len(lines):
                yield "".join(parts), count
                parts, size, count = [], 0, 0
    if count:
        yield "".join(parts), count


def check_response(response: dict) -> None:
    """Raises ``BulkRejected`` when a bulk response reports failed items.  A conflict (409) is none: the
    index holds a newer version of that document already."""
    if response.get("errors"):
        results = [next(iter(i.values()), {}) for i in response.get("items", [])]
        failed = [r for r in results if r.get("error") and r.get("status") != 409]
        if failed or not results:
            raise BulkRejected(f"{len(failed)} bulk items rejected, first: {failed[:1]}")


class BulkIndexWriter:
    """Sends a frame of (action, document) rows from the executors in bounded requests.

    ``transport_factory`` is called once per task with a name for that task's requests (the
    same when Spark retries the task) and returns a callable that takes a request body (str)
    and returns the parsed bulk response."""

    def __init__(self, transport_factory: Callable[[], Callable[[str], dict]], max_bytes: int = 5_000_000, max_actions: int = 1_000):
        self.transport_factory = transport_factory
        self.max_bytes = max_bytes
        self.max_actions = max_actions

    def write(self, actions: DataFrame) -> int:
        """Sends all documents and returns how many there were."""
        from pyspark import cloudpickle

        # The task code below lives in this module; shipping the module with the task means
        # executors need no installed copy of the package.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        factory, max_bytes, max_actions = self.transport_factory, self.max_bytes, self.max_actions
        write_id = uuid.uuid4().hex

        def send_all(batches):
            from pyspark import TaskContext

            send = None
            for body, count in _requests(batches, max_bytes, max_actions):
                send = send or factory(f"{write_id}-{TaskContext.get().partitionId():05d}")
                check_response(send(body))
                yield pa.RecordBatch.from_pydict({"sent": [count]})

        lines = F.concat("action", F.lit("\n"), "document", F.lit("\n"))
        ready = actions.select(lines.alias("lines")).select("lines", F.octet_length("lines").cast("long").alias("bytes"))
        return ready.mapInArrow(send_all, "sent long").agg(F.coalesce(F.sum("sent"), F.lit(0))).first()[0]


class HttpTransport:
    """POSTs bulk bodies to ``<url>/_bulk``.  Endpoint and credentials come from the caller."""

    def __init__(self, url: str, headers: dict | None = None, timeout: float = 60.0):
        self.url = url.rstrip("/") + "/_bulk"
        self.headers = {"Content-Type": "application/x-ndjson", **(headers or {})}
        self.timeout = timeout

    def __call__(self, task: str = ""):
        def send(body: str) -> dict:
            req = urllib.request.Request(self.url, data=body.encode("utf-8"), headers=self.headers, method="POST")
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return json.loads(resp.read())

        return send


class FolderTransport:
    """Stores each bulk body as one file under ``path`` (any file system pyarrow can open) and
    acknowledges every item: an offline stand-in for the index.  Files are named by task and
    request number, so a retried task replaces its own requests."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, task: str = ""):
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(self.path)
        filesystem.create_dir(root, recursive=True)
        numbers = iter(range(1 << 62))

        def send(body: str) -> dict:
            name = f"{root}/request-{task or uuid.uuid4().hex}-{next(numbers):06d}.ndjson"
            with filesystem.open_output_stream(name) as out:
                out.write(body.encode("utf-8"))
            n = body.count("\n") // 2
            return {"errors": False, "items": [{"index": {"status": 201}}] * n}

        return send


def read_requests(spark, path: str) -> DataFrame:
    """Reads the bodies a ``FolderTransport`` stored: one row per document with its request
    file, action, document and request size in bytes."""
    bodies = spark.read.format("binaryFile").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("request"), F.col("content").cast("string").alias("value")
    )
    lines = bodies.select(
        "request",
        F.octet_length("value").alias("request_bytes"),
        F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("line", "text"),
    )
    pairs = lines.groupBy("request", "request_bytes", (F.col("line") / 2).cast("int").alias("item")).agg(
        F.max(F.when(F.col("line") % 2 == 0, F.col("text"))).alias("action"),
        F.max(F.when(F.col("line") % 2 == 1, F.col("text"))).alias("document"),
    )
    return pairs.select("request", "item", "request_bytes", "action", "document")
