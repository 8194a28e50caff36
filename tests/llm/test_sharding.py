"""Shards hold every row once, in an order that is random and does not change."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstack.llm import sharding

DOCS = "doc_id long, text string, tags map<string,string>"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, f"text {k} " * (k % 7), {"k": str(k)}) for k in range(2000)] + [(None, None, None)] * 900 + [(5, "again", None)] * 100 + [(9, "x" * 300_000, None)]
    return spark.createDataFrame(rows, DOCS).repartition(6).withColumns({c: F.lit("x") for c in ("bucket", "place", "shard", "slot", "row", "at")})


def test_every_row_once_and_shards_of_equal_size(spark, docs):
    rows = sharding.shuffled(docs, bucket_bytes=20_000)
    buckets = Counter(r[0] for r in rows.select("bucket").collect())
    assert len(buckets) > 10 and max(buckets.values()) < 3 * 3001 / len(buckets)  # 900 equal rows are spread too
    placed = sharding.sharded(rows, 7).collect()
    counts = Counter(r["shard"] for r in placed)
    assert sorted(counts) == list(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(n))
    same = lambda r: (r["doc_id"], r["text"])
    assert Counter(same(r["row"]) for r in placed) == Counter(same(r) for r in docs.collect())
    order = [r["row"]["doc_id"] for r in sorted(placed, key=lambda r: (r["shard"], r["slot"])) if r["row"]["doc_id"] is not None]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.1


def test_order_depends_on_rows_and_seed_alone():
    draws = np.random.default_rng(1).integers(-2**62, 2**62, 500)
    arrived = np.random.default_rng(2).permutation(500)
    assert (draws[sharding.random_order(draws, 3, 42)] == draws[arrived][sharding.random_order(draws[arrived], 3, 42)]).all()
    assert (sharding.random_order(draws, 3, 42) != sharding.random_order(draws, 3, 43)).any()


def test_shards_are_written_in_order(spark, docs, scratch):
    path = os.path.join(scratch, "shards")
    sharding.write_shards(sharding.sharded(sharding.shuffled(docs), 4), path)
    assert sorted(n for n in os.listdir(path) if n.startswith("shard")) == [f"shard={k}" for k in range(4)]
    assert spark.read.parquet(path).count() == docs.count()


def test_few_rows_and_none(spark):
    one = sharding.sharded(sharding.shuffled(spark.createDataFrame([(1, None, None)], DOCS)), 8).collect()
    assert [(r["shard"], r["slot"]) for r in one] == [(0, 0)]
    assert sharding.sharded(sharding.shuffled(spark.createDataFrame([], DOCS))).collect() == []
