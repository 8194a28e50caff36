"""Packing tokenised documents into training sequences of at most a fixed length.

Documents longer than a sequence are cut into full pieces, the first of which may be shorter.
Pieces are packed by minimum bin slack: for each sequence, a subset-sum over the lengths still
available (a bitset of reachable sums) finds the fullest combination, which is then removed.

That choice depends on how many pieces of each length there are and on nothing else.  There are at
most as many lengths as a sequence has tokens, so the histogram is small whatever the corpus, and
one combination is used as often as the counts allow.  The result is a short list of patterns.
Spark then numbers the pieces of each length and looks up where each number goes.

Defined cases: a null text is an empty one and an empty one is its end mark alone; rows that repeat
a ``doc_id`` are separate documents; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstack.llm.texts import map_texts, settled

LENGTH = 2048
#: How this vocabulary's text is split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
#: Parts into which the pieces of one length are numbered side by side.
PARTS = 1024


def ranks(folder: str) -> dict[bytes, int]:
    """The ids of the byte-level vocabulary of ``folder`` by the bytes that they stand for."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def encoder(folder: str) -> Callable[[str], list[int]]:
    """The function that gives a text's ids in the byte-level vocabulary of ``folder``, special tokens of its
    JSON file included."""
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        special = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks(folder), special_tokens=special)
    whole = lru_cache(maxsize=1)(lambda: Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")))

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # its split pattern gives up on about a million blanks in a row
            return whole().encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, folder: str, length: int = LENGTH, end: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's token ids, closed by ``end``, in
    pieces of at most ``length``."""
    def start():
        encode = encoder(folder)

        def pieces(text: str | None) -> tuple[list[dict]]:
            ids = array("I", encode(text or ""))
            ids.append(end)
            first = len(ids) % length or length
            cuts = [0, *range(first, len(ids) + 1, length)]
            return ([{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
                     for k, (a, b) in enumerate(zip(cuts, cuts[1:]))],)

        return lambda texts: [pieces(t) for t in texts]

    return map_texts(docs, f"pieces {PIECES}", start).select("doc_id", F.inline("pieces"))


def fullest(counts: dict[int, int], length: int) -> dict[int, int]:
    """The combination of available lengths, how many of each, that fills ``length`` best, with the
    longest piece left among them."""
    longest = max(counts)
    room = (1 << length - longest + 1) - 1  # bit s: a sum of s fits beside the longest piece
    sums, steps = 1, []
    for size in sorted(counts, reverse=True):
        left = min(counts[size] - (size == longest), (length - longest) // size)
        take = 1
        while left > 0:  # 1, 2, 4, ... pieces at once reach every number of them
            take = min(take, left)
            steps.append((size, take, sums))
            sums |= sums << size * take & room
            left, take = left - take, take * 2
        if sums >> length - longest:
            break
    total, chosen = sums.bit_length() - 1, {longest: 1}
    for size, take, before in reversed(steps):
        if not before >> total & 1:
            total -= size * take
            chosen[size] = chosen.get(size, 0) + take
    return chosen


def patterns(counts: dict[int, int], length: int) -> Iterator[tuple[dict[int, int], int]]:
    """Combinations and how many sequences use each, until no piece is left."""
    counts = {size: n for size, n in counts.items() if n}
    while counts:
        chosen = fullest(counts, length)
        times = min(counts[size] // n for size, n in chosen.items())
        yield chosen, times
        for size, n in chosen.items():
            counts[size] -= n * times
            if not counts[size]:
                del counts[size]


def places(counts: dict[int, int], length: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(length, from, to, per sequence, first sequence, offset): the pieces of a length numbered
    ``from`` to ``to`` (exclusive) fill sequences from ``first`` on, ``per sequence`` in each."""
    used, sequence = dict.fromkeys(counts, 0), 0
    for chosen, times in patterns(counts, length):
        offset = 0
        for size, n in sorted(chosen.items(), reverse=True):
            yield size, used[size], used[size] + n * times, n, sequence, offset
            used[size] += n * times
            offset += size * n
        sequence += times


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` (with ``length``) plus ``sequence_id`` and ``offset``.  Offsets in a sequence have no gaps."""
    spark = pieces.sparkSession
    pieces = settled(pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS))))
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = spark.createDataFrame(list(places(counts, length)),
                                  "size long, low long, high long, each long, first long, at long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("length").alias("size"), F.col("part").alias("in_part"),
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # Where each part's numbers meet the table's ranges: a few rows for each part.
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = (pieces.join(parts, (F.col("length") == F.col("size")) & (F.col("part") == F.col("in_part")))
                .withColumn("number", F.col("before") + F.row_number().over(within) - 1).drop("size", "in_part", "before", "part"))
    # The ranges of a length, in order, are one array of a bounded table: at most a few thousand in all.
    ranges = table.groupBy("size").agg(F.array_sort(F.collect_list(F.struct("low", "high", "each", "first", "at"))).alias("ranges"))
    found = F.element_at(F.filter("ranges", lambda r: (r["low"] <= F.col("number")) & (F.col("number") < r["high"])), 1)
    nth = F.col("number") - F.col("to.low")
    return (numbered.join(F.broadcast(ranges), F.col("length") == F.col("size")).withColumn("to", found)
            .select(*(c for c in pieces.columns if c != "part"),
                    (F.col("to.first") + F.floor(nth / F.col("to.each"))).alias("sequence_id"),
                    (F.col("to.at") + nth % F.col("to.each") * F.col("length")).alias("offset")))
