"""Nearest vectors by exact search over binary codes and a ranking by cosine.

Every vector gets a code of ``BITS`` bits, the signs of as many random projections of all its elements:
the smaller the angle between two vectors, the fewer bits differ.  Multi-index hashing finds every code
within a given distance of a query's, and the vectors behind them are ranked by their cosine with the query.

A code is cut into segments, each an index of its own.  A query looks up, segment by segment, all values
within a radius of its own value and checks the codes found there in full.  After radius ``r`` in all
``m`` segments, every code at a distance below ``m * (r + 1)`` has been met: a code that was missed differs by
more than ``r`` bits in each segment.  Radii grow until the distance wanted lies below that bound.

The distance wanted follows from the k-th best cosine met so far.  The number of bits in which two codes differ
is binomial, with the angle between the vectors as its parameter, and the search covers ``MARGIN`` standard
deviations above its mean.  So a neighbour is missed in about one case of 40, however many vectors there are.

Vectors and queries are dealt out in blocks, and each pair of blocks is searched in one task, whatever
the vectors are: many copies of one vector fill no task.

Defined cases: rows without an id or without elements take no part; elements that are null, NaN or infinite
count as 0, and a vector of zeros has cosine 0 with all; a query meets vectors of its own length only; of
rows that share an id, the one with the smallest vector counts; ties go to the smaller id; with fewer than
k other rows, all of them are returned; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

BITS = 512
#: Bits of a segment at least and at most.
SEGMENT = (4, 16)
#: Standard deviations of a code distance above its mean that a search covers.
MARGIN = 2.0
#: Vectors, and queries, of a block at most, and elements of a block's vectors.
BLOCK, ELEMENTS = 1 << 14, 1 << 23


def codes_of(vectors: np.ndarray, bits: int = BITS, seed: int = 5) -> np.ndarray:
    """The codes of a matrix of vectors, one row of 64-bit words for each."""
    directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], bits)).astype(np.float32)
    return np.packbits(vectors @ directions > 0, axis=1, bitorder="little").view(np.uint64)


class CodeIndex:
    """Codes with a table of positions for each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.width = min(max(round(math.log2(len(codes))), SEGMENT[0]), SEGMENT[1])
        values = self.segments(codes)
        self.order = np.argsort(values, axis=1, kind="stable")
        every = np.arange((1 << self.width) + 1)
        self.starts = np.stack([np.searchsorted(v[o], every) for v, o in zip(values, self.order)])
        ones = np.bitwise_count(every[:-1])
        self.flips = [np.flatnonzero(ones == radius) for radius in range(self.width + 1)]

    def segments(self, codes: np.ndarray) -> np.ndarray:
        """The value of every segment (rows) of every code (columns)."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1, bitorder="little")
        cuts = range(0, bits.shape[1], self.width)
        return np.stack([bits[:, at : at + self.width] @ (1 << np.arange(min(self.width, bits.shape[1] - at))) for at in cuts])

    def within(self, code: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], float]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes up to a distance from ``code``.  ``wanted`` names that distance, given
        the positions and distances of the codes met so far."""
        own = self.segments(code[None])
        rows = np.arange(len(own))[:, None]
        distances = np.zeros(len(self.codes), np.int64)
        met = np.zeros(len(self.codes), bool)
        for radius, flips in enumerate(self.flips):
            values = own ^ flips
            first, last = self.starts[rows, values], self.starts[rows, values + 1]
            found = last > first
            segment, first, sizes = np.nonzero(found)[0], first[found], (last - first)[found]
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            now = np.zeros(len(met), bool)
            now[self.order[np.repeat(segment, sizes), np.repeat(first, sizes) + within]] = True
            fresh = np.flatnonzero(now & ~met)
            met[fresh] = True
            distances[fresh] = np.bitwise_count(self.codes[fresh] ^ code).sum(axis=1)
            at = np.flatnonzero(met)
            limit = wanted(at, distances[at])
            if limit < len(own) * (radius + 1):
                break
        at = at[distances[at] <= limit]
        return at, distances[at]


def unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix of rows of length 1."""
    flat = pc.list_flatten(column).combine_chunks().to_numpy(zero_copy_only=False).astype(float)
    matrix = np.where(np.isfinite(flat), flat, 0).reshape(len(column), -1)
    least = np.finfo(float).tiny
    matrix /= np.maximum(np.abs(matrix).max(axis=1, keepdims=True), least)  # so that no square overflows
    return (matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), least)).astype(np.float32)


def most_alike(index: CodeIndex, vectors: np.ndarray, code: np.ndarray, vector: np.ndarray, k: int):
    """Positions, code distances and cosines of the ``k`` rows of ``vectors`` most alike ``vector``."""

    def reach(at: np.ndarray, _) -> float:
        if len(at) < k or not vector.any():  # zeros have no angle to go by
            return math.inf
        cosine = np.partition(vectors[at] @ vector, len(at) - k)[len(at) - k]
        share = math.acos(min(max(float(cosine), -1.0), 1.0)) / math.pi
        return BITS * share + MARGIN * math.sqrt(BITS * share * (1 - share))

    at, distances = index.within(code, reach)
    cosines = np.round(vectors[at].astype(float) @ vector.astype(float), 9)  # equal vectors tie in every block
    best = np.lexsort((at, -cosines))[:k]
    return at[best], distances[best], cosines[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, neighbour_id, distance, similarity): the ``k`` rows of ``vectors`` nearest to each of
    ``queries``, itself left out.  Both have ``id`` and ``vector``; ``distance`` counts the bits in which the codes differ."""
    sizes = [df.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first() for df in (vectors, queries)]
    blocks, lots = (n // min(block, max(ELEMENTS // max(longest, 1), 1)) + 1 for n, longest in sizes)

    def dealt(df: DataFrame, name: str, own: str, n: int, other: str, others: int) -> DataFrame:
        single = df.where("id is not null and size(vector) > 0").groupBy("id").agg(F.min("vector").alias("vector"))
        # A name for each side: frames with a common origin share the column otherwise, and one side would lose it.
        return single.select(F.col("id").alias(name), "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(n)).alias(own),
                             F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    stored = dealt(vectors, "neighbour_id", "block", blocks, "lot", lots)
    asked = dealt(queries, "query_id", "lot", lots, "block", blocks)
    schema = StructType([asked.schema["query_id"], stored.schema["neighbour_id"],
                         StructField("distance", LongType()), StructField("similarity", DoubleType())])
    columns = to_arrow_schema(schema)

    def search(own: pa.Table, questions: pa.Table) -> pa.Table:
        if not own.num_rows or not questions.num_rows:
            return columns.empty_table()
        own = own.sort_by("neighbour_id")
        known, posed = unit_vectors(own["vector"]), unit_vectors(questions["vector"])
        index = CodeIndex(codes_of(known))
        found = [most_alike(index, known, code, vector, k + 1) for code, vector in zip(codes_of(posed), posed)]
        at, distances, cosines = map(np.concatenate, zip(*found))
        asker = np.repeat(np.arange(len(found)), [len(part[0]) for part in found])
        return pa.Table.from_arrays([questions["query_id"].take(pa.array(asker)), own["neighbour_id"].take(pa.array(at)), pa.chunked_array([distances]),
                                     pa.chunked_array([cosines])], schema=columns)

    keys = ("length", "block", "lot")
    met = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, schema)
    by_angle = Window.partitionBy("query_id").orderBy(F.desc("similarity"), "neighbour_id")
    return (met.where("neighbour_id != query_id").withColumn("rank", F.row_number().over(by_angle)).where(F.col("rank") <= k)
            .select("query_id", "rank", "neighbour_id", "distance", "similarity"))
