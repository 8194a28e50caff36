"""Shuffling a corpus and cutting it into shards of equally many rows.

A corpus too large for one machine's memory is shuffled in two passes.  The first scatters the rows at
random over buckets that fit into memory, by a seeded hash.  The second puts the rows of each bucket
into random order (Fisher and Yates) and writes them.  The buckets in order are then one random order of
the whole corpus, which is cut into shards whose numbers of rows differ by one at most.

The hash covers every column and the task that read the row, so that not even a third of all rows being
equal fills one bucket.  Places are counted in what the second pass has written: a task that runs again
after an executor was lost cannot change them.

Defined cases: nulls and repeated rows are rows like any others; a row larger than a bucket has one of its
own size; with fewer rows than shards some shards are empty; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StructField, StructType, VariantType

from tickstack.workspace import run_dir

SHARDS = 8
#: Text in a bucket, on average.  A task holds two buckets' worth while it puts the rows in order.
BUCKET_BYTES = 64 << 20
#: Rows handed back at a time.
SLICE = 1024


def random_order(draws: np.ndarray, bucket: int, seed: int) -> np.ndarray:
    """The rows of a bucket in random order.  It depends on their hashes, not on how they arrived."""
    order = np.argsort(draws, kind="stable")
    np.random.default_rng((seed, bucket)).shuffle(order)
    return order


def shuffled(docs: DataFrame, size: str = "text", bucket_bytes: int = BUCKET_BYTES, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` in random order, as a table written to the shared folder: ``bucket`` and ``place``
    within the bucket, both from 0, come first and the columns of ``docs`` as the struct ``row``.  ``size`` names the
    text column that takes up the memory."""
    volume = docs.agg(F.coalesce(F.sum(F.octet_length(size)), F.lit(0))).first()[0]
    buckets = max(1, -(-volume // bucket_bytes))
    hashable = [docs[f"`{f.name}`"] for f in docs.schema if not isinstance(f.dataType, (MapType, VariantType))]
    draw = F.xxhash64(*hashable, F.spark_partition_id(), F.lit(seed))
    drawn = docs.select(draw.alias("draw"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
    scattered = (drawn.withColumn("bucket", F.pmod("draw", F.lit(buckets)).cast("int"))
                 .repartitionById(buckets, "bucket").select("bucket", "draw", "row"))

    def run(batches):
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None:
            return
        found, whole = rows.column("bucket").to_numpy(), rows.column("row").combine_chunks()
        for bucket in np.unique(found):
            own = np.flatnonzero(found == bucket)
            order = own[random_order(rows.column("draw").to_numpy()[own], int(bucket), seed)]
            for at in range(0, len(order), SLICE):
                part = whole.take(pa.array(order[at : at + SLICE]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), bucket, np.int64)), pa.array(np.arange(at, at + len(part))), part],
                    names=["bucket", "place", "row"])

    path = f"{run_dir(docs.sparkSession, 'shuffled')}/rows"
    fields = [StructField("bucket", LongType()), StructField("place", LongType()), scattered.schema["row"]]
    scattered.mapInArrow(run, StructType(fields)).write.parquet(path)
    return docs.sparkSession.read.schema(StructType(fields)).parquet(path)


def sharded(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` as ``shuffled`` gives them, plus ``shard`` and ``slot``, the row's place in its shard."""
    counts = rows.groupBy("bucket").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("bucket").alias("of"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"),
                           F.sum("n").over(Window.partitionBy()).alias("total"))
    # One row for each bucket: some thirty bytes for every 64 MB of text.
    placed = rows.join(F.broadcast(starts), F.col("bucket") == F.col("of")).withColumn("at", F.col("first") + F.col("place"))
    shard = F.expr(f"at * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).select(*rows.columns, "shard", (F.col("at") - first).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Writes the documents of ``sharded`` rows to one folder for each shard, in the order of their slots.  The new
    ``shard`` and ``slot`` take the place of columns of that name."""
    columns = [F.col(f"row.`{c}`").alias(c) for c in placed.schema["row"].dataType.names if c not in ("shard", "slot")]
    (placed.select("shard", "slot", *columns).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
