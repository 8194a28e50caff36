"""How the tokens of two vocabularies correspond, counted over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, a group ends, and all
tokens of one side in a group are linked to all of the other side.  The count of a pair of tokens is the
number of documents that hold it linked.  What a document gets back depends on these counts, so that every
pair is counted over the whole corpus first:

1. Tasks turn documents into runs: their pair-document records, sorted, with the distinct pairs of the run
   and in how many of its documents each occurs.  Runs are compressed and written to the shared folder.
2. The distinct pairs of every run are partitioned by radix.  A task merges its share of all runs through a
   heap, in the order of the first side's tokens, which adds up each pair's documents and gives the highest
   count of each first-side token on the way.  The totals go back to the runs that they came from.
3. Every run adds up its documents' results.

A pair that every document holds is one entry of each run and not one of each document, whatever its share
of the corpus.

Defined cases: null and empty texts have no tokens, and neither have texts that a vocabulary does not give
back byte for byte; rows that repeat a ``doc_id`` are separate documents; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from functools import lru_cache
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from tokenizers import Tokenizer

from tickstack.llm.packing import SPLIT, ranks
from tickstack.llm.texts import settled
from tickstack.workspace import run_dir

#: Pair-document records in a run, and entries that one task merges: what a worker holds in memory.
RECORDS, ENTRIES = 1_000_000, 3_000_000
LOW = (1 << 32) - 1
BYTE = re.compile(r"<0x([0-9A-F]{2})>")
STATS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs long"


class Aligner:
    """Aligns the byte-level vocabulary and the piece vocabulary of a folder on a text with a blank before it."""

    def __init__(self, folder: str):
        own = ranks(folder)
        self.folder = folder
        self.fast = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=own, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        first = [piece for piece, _ in sorted(own.items(), key=itemgetter(1))]
        self.second = [piece_bytes(self.pieces.id_to_piece(k)) for k in range(self.pieces.get_piece_size())]
        self.lengths = [np.array([len(x) for x in side], np.int64) for side in (first, self.second)]
        self.size = max(len(first), len(self.second))
        #: Every id as text after each of the marks that can stand before it.
        self.written = [f"{mark}{k}".encode() for mark in ",|;" for k in range(self.size)]

    def ids(self, text: str) -> tuple[list[int], list[int]]:
        try:
            first = self.fast.encode(" " + text, disallowed_special=())
        except ValueError:  # its split pattern gives up on about a million blanks in a row
            whole = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            whole.encode_special_tokens = True
            first = whole.encode(" " + text, add_special_tokens=False).ids
        return first, self.pieces.encode(text)

    def document(self, text: str | None) -> tuple[tuple, np.ndarray, np.ndarray]:
        """A document's ``STATS``, its distinct pairs in order and the links of each."""
        sides = self.ids(text) if text else ((), ())
        # The first vocabulary has every byte and loses none; the second may read characters as others.
        if not text or b"".join(map(self.second.__getitem__, sides[1])) != f" {text}".encode("utf-8", "replace"):
            return (0, 0, 0, 0, "", 0), np.zeros(0, np.int64), np.zeros(0, np.int64)
        a, b = (np.array(ids, np.int64) for ids in sides)
        a_ends, b_ends = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b)))
        shared = a_ends[np.isin(a_ends, b_ends, assume_unique=True)]
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        digest = hashlib.sha256(self.text(a, b, a_group, b_group)).hexdigest()
        keys, links = distinct_links(a, b, a_group, b_group, len(shared))
        return (len(a), len(b), len(shared), int(links.sum()), digest, len(keys)), keys, links

    def text(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> bytes:
        """The groups in order: ids with commas, a bar between the sides, semicolons between groups."""
        begins = lambda group: np.concatenate(([True], group[1:] != group[:-1]))
        places = np.concatenate((a + self.size * 2 * begins(a_group), b + self.size * begins(b_group)))
        order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
        return b"".join(map(self.written.__getitem__, places[order].tolist()))[1:]


def piece_bytes(piece: str) -> bytes:
    byte = BYTE.fullmatch(piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


def distinct_links(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs (first side's id in the upper half) of tokens that share a group, in order, and how often
    each is linked.  Tokens that a group repeats are counted before they are paired."""
    a_keys, a_times = np.unique(a_group << 32 | a, return_counts=True)
    b_keys, b_times = np.unique(b_group << 32 | b, return_counts=True)
    partners = np.bincount(b_keys >> 32, minlength=groups)
    first = np.cumsum(partners) - partners
    own = a_keys >> 32
    each = partners[own]
    left = np.repeat(np.arange(len(a_keys)), each)
    right = np.arange(len(left)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(first[own], each)
    keys = (a_keys[left] & LOW) << 32 | b_keys[right] & LOW
    order = np.argsort(keys, kind="stable")
    keys, links = keys[order], (a_times[left] * b_times[right])[order]
    begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[begins], np.add.reduceat(links, begins)


@lru_cache(maxsize=1)
def aligner(folder: str) -> Aligner:
    return Aligner(folder)


def packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(numbers).tobytes(), 3)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def radix(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each pair, spread evenly whichever tokens are frequent."""
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % parts


def written_runs(docs: DataFrame, folder: str) -> DataFrame:
    """The runs of ``docs``, written to the shared folder: ``docs`` with their ``STATS``, the run's distinct pairs as
    ``keys`` (differences) with the number of ``holders`` of each, and for each record the ``places`` of its pair among them
    and its ``links``."""
    rows = docs.select("doc_id", docs["text"].alias("_text"))
    document = StructType([rows.schema["doc_id"], *StructType.fromDDL(STATS).fields])
    schema = StructType([*StructType.fromDDL("run long, entries long, keys binary, holders binary, places binary, links binary").fields,
                         StructField("docs", ArrayType(document))])

    def run_row(number, ids, stats, keys, links):
        pairs, places = np.unique(np.concatenate(keys), return_inverse=True)
        members = pa.StructArray.from_arrays([pa.concat_arrays(ids), *map(pa.array, zip(*stats))], names=document.fieldNames())
        blobs = (packed(np.diff(pairs, prepend=0)), packed(np.bincount(places, minlength=len(pairs))), packed(places.astype(np.uint32)),
                 packed(np.concatenate(links)))
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([len(pairs)]), *(pa.array([blob], pa.binary()) for blob in blobs),
             pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members)], names=schema.fieldNames())

    def run(batches):
        align = aligner(folder).document
        number, size, parts = TaskContext.get().partitionId() << 32, 0, ([], [], [], [])
        for batch in batches:
            for k in range(batch.num_rows):
                stats, keys, links = align(batch.column(1)[k].as_py())
                for part, new in zip(parts, (batch.column(0).slice(k, 1), stats, keys, links)):
                    part.append(new)
                size += len(keys) + 1
                if size >= RECORDS:
                    yield run_row(number, *parts)
                    number, size, parts = number + 1, 0, ([], [], [], [])
        if size:
            yield run_row(number, *parts)

    path = f"{run_dir(docs.sparkSession, 'alignment')}/runs"
    rows.mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def merged(pages: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[list[int]], dict[int, int]]:
    """The total of each entry of sorted (keys, holders) ``pages``, page by page, and the highest total of each
    first-side token."""
    totals: list[list[int]] = [[] for _ in pages]
    highest: dict[int, int] = {}
    streams = (zip(keys.tolist(), repeat(k), holders.tolist()) for k, (keys, holders) in enumerate(pages))
    for key, same in groupby(heapq.merge(*streams), key=itemgetter(0)):
        entries = list(same)
        total = sum(entry[2] for entry in entries)
        for entry in entries:
            totals[entry[1]].append(total)
        if total > highest.get(key >> 32, 0):
            highest[key >> 32] = total
    return totals, highest


def counted(runs: DataFrame, parts: int) -> DataFrame:
    """(part, run, totals): the corpus-wide counts of each run's pairs, part by part, and for each part a row without
    ``run`` whose ``highest`` holds the highest count of each first-side token."""
    def paged(batches):
        for batch in batches:
            for number, keys, holders in zip(*(batch.column(k).to_pylist() for k in range(3))):
                keys, holders = np.cumsum(unpacked(keys)), unpacked(holders)
                part = radix(keys, parts)
                order = np.argsort(part, kind="stable")
                found, first = np.unique(part[order], return_index=True)
                pages = [order[i:j] for i, j in zip(first, [*first[1:], len(order)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), number)), pa.array([packed(keys[p]) for p in pages], pa.binary()),
                     pa.array([packed(holders[p]) for p in pages], pa.binary())], names=["part", "run", "keys", "holders"])

    def merge(batches):
        rows = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in range(4))))
        for part, own in groupby(rows, key=itemgetter(0)):
            own = list(own)
            totals, highest = merged([(unpacked(keys), unpacked(holders)) for _, _, keys, holders in own])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * (len(own) + 1)), pa.array([*(row[1] for row in own), None], pa.int64()),
                 pa.array([*(packed(np.array(t, np.int64)) for t in totals), None], pa.binary()),
                 pa.array([None] * len(own) + [list(highest.items())], pa.map_(pa.int64(), pa.int64()))],
                names=["part", "run", "totals", "highest"])

    pages = runs.select("run", "keys", "holders").mapInArrow(paged, "part long, run long, keys binary, holders binary")
    return settled(pages.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part", "run")
                   .mapInArrow(merge, "part long, run long, totals binary, highest map<long,long>"))


def align_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs``: tokens of
    each side, groups, links, links whose count is their first-side token's highest, and the sum of the counts over the
    links.  ``folder`` holds the vocabularies on every executor."""
    spark = docs.sparkSession
    runs = written_runs(docs, folder)
    entries = runs.agg(F.coalesce(F.sum("entries"), F.lit(0))).first()[0]
    parts = max(1, -(-entries // ENTRIES), spark.sparkContext.defaultParallelism)
    counts = counted(runs, parts)
    # One number for each token of the first vocabulary at most.
    tops = counts.where("run is null").select(F.explode("highest").alias("token", "n")).groupBy("token").agg(F.max("n").alias("n")).collect()
    highest = np.zeros(max((r["token"] for r in tops), default=0) + 1, np.int64)
    for r in tops:
        highest[r["token"]] = r["n"]
    shared = spark.sparkContext.broadcast(highest)
    back = (counts.where("run is not null").groupBy(F.col("run").alias("of"))
            .agg(F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("pages")))
    document = runs.schema["docs"].dataType.elementType
    out = StructType([document["doc_id"], *StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                                              "count_sum long, groups_sha256 string").fields])

    def add_up(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                keys, places, links, pages = (batch.column(c)[k].as_py() for c in ("keys", "places", "links", "pages"))
                keys, places, links = np.cumsum(unpacked(keys)), unpacked(places, np.uint32), unpacked(links)
                totals = np.zeros(len(keys), np.int64)
                if pages:
                    totals[np.argsort(radix(keys, parts), kind="stable")] = np.concatenate([unpacked(p["totals"]) for p in pages])
                best = totals == shared.value[keys >> 32]
                members = batch.column("docs")[k].values
                ends = np.concatenate(([0], np.cumsum(members.field("pairs").to_numpy())))
                by_document = lambda values: pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[ends]))
                sums = {"n_best": by_document(links * best[places]), "count_sum": by_document(links * totals[places])}
                yield pa.RecordBatch.from_arrays([sums[n] if n in sums else members.field(n) for n in out.names], names=out.names)

    return (runs.join(back, F.col("run") == F.col("of"), "left").select("keys", "places", "links", "pages", "docs")
            .mapInArrow(add_up, out))
