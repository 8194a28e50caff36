"""Near-duplicate documents by the distance of their fingerprints.

A document's 64-bit fingerprint takes, bit by bit, the majority over the hashes of its word
shingles, so that documents which share most shingles differ in few bits.  Fingerprints within a
few bits are linked and linked documents form groups.

Links are found once for each distinct fingerprint.  Two fingerprints that differ in at most ``d``
bits agree on at least two of ``d + 2`` blocks of bits.  So every fingerprint is dealt out once for
each pair of blocks, and those that agree on a pair meet in one task.  There a binary trie is joined
with itself: pairs of nodes descend together, add up the bits in which they differ, and are dropped
once these exceed ``d`` or once all that is below them is linked already.  A task returns one link for
each fingerprint at most, however many lie close together.

Fingerprints of one template's copies can agree on a pair of blocks in any number.  Those of a pair that more
than ``GROUP`` share are dealt out again, by the same rule on the bits outside the pair: they still differ in at most
``d`` of these, so no link is lost.

Defined cases: a null or blank text has the fingerprint 0, which links like any other; a text of fewer
words than a shingle is one shingle; a null ``doc_id`` is never a group's name unless all are null;
rows that repeat a ``doc_id`` come back as often; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstack.llm.groups import connected
from tickstack.llm.texts import map_texts, settled

SHINGLE, DISTANCE = 4, 4
#: Node pairs expanded at a time, which bounds a task's memory.
PAIRS = 200_000
HASHES = 65_536
#: Fingerprints that agree on a pair of blocks and still meet in one task.
GROUP = 1_000_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES):
        part = hashes[at : at + HASHES].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, bits): the fingerprint as a signed 64-bit number."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return map_texts(docs, "bits long", lambda: lambda texts: [(signed(fingerprint(t, shingle)),) for t in texts])


def split(ones: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where a sorted node's second child begins.  ``ones``: running count of the bit below it."""
    return high - (ones[high] - ones[low])


def trie_links(prints: np.ndarray, bounds: np.ndarray, distance: int) -> np.ndarray:
    """For each of ``prints`` (distinct and sorted within the groups that ``bounds`` separate) the index
    of its group's representative: two have the same if steps of at most ``distance`` bits join them."""
    label = np.arange(len(prints))
    roots = np.stack([bounds[:-1], bounds[1:]] * 2 + [np.zeros(len(bounds) - 1, np.int64)])
    todo = [(63, roots)]
    while todo:
        bit, pairs = todo.pop()
        if pairs.shape[1] > PAIRS:
            todo += [(bit, pairs[:, k : k + PAIRS]) for k in range(0, pairs.shape[1], PAIRS)]
            continue
        a, a_end, b, b_end, errors = pairs
        # One component below both nodes: nothing left to find.
        changes = np.concatenate(([0], np.cumsum(label[1:] != label[:-1])))
        joined = (label[a] == label[b]) & (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
        single = (a_end - a == 1) & (b_end - b == 1) & ~joined
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= distance
            label = merged(label, x[near], y[near])
        a, a_end, b, b_end, errors = pairs[:, ~(joined | single)]
        if not len(a):
            continue
        ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)))
        a_mid, b_mid, own = split(ones, a, a_end), split(ones, b, b_end), a == b
        children = [np.stack([a, a_mid, b, b_mid, errors]), np.stack([a_mid, a_end, b_mid, b_end, errors]),
                    np.stack([a, a_mid, b_mid, b_end, errors + 1]),
                    np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, ~own]]
        children = np.concatenate(children, axis=1)
        c, c_end, d, d_end, errors = children
        more = (c < c_end) & (d < d_end) & (errors <= distance) & ~((c == d) & (c_end - c == 1))
        if more.any():
            todo.append((bit - 1, children[:, more]))
    return label


def merged(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``label`` after joining the groups of ``x`` and ``y``; each label is its group's smallest index."""
    while True:
        p, q = label[x], label[y]
        if (p == q).all():
            return label
        np.minimum.at(label, np.maximum(p, q), np.minimum(p, q))
        while (label != label[label]).any():
            label = label[label]


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(group, print) arrays of sorted batches, cut only between groups."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        group, prints = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        if not len(group):
            continue
        cut = np.searchsorted(group, group[-1])
        if cut or kept and kept[-1][0][-1] != group[0]:
            yield tuple(np.concatenate(x) for x in zip(*kept, (group[:cut], prints[:cut])))
            kept = []
        kept.append((group[cut:], prints[cut:]))
    if kept:
        yield tuple(np.concatenate(x) for x in zip(*kept))


def dealt(value: str, width: int, blocks: int) -> tuple[Column, int]:
    """A (key, rest) for each pair of the ``blocks`` into which ``value``, a number of ``width`` bits, is cut: which pair it is
    with its bits, and the bits outside it.  Also gives the number of bits that keys have."""
    edges = [width * k // blocks for k in range(blocks + 1)]
    pairs = list(combinations(range(blocks), 2))

    def joined(of) -> Column:
        bits = F.lit(0).cast("long")
        for k in of:
            size = edges[k + 1] - edges[k]
            bits = F.shiftleft(bits, size) + F.shiftrightunsigned(value, edges[k]).bitwiseAND(F.lit((1 << size) - 1))
        return bits

    room = 2 * -(-width // blocks)
    keys = [F.struct((F.lit(n << room) + joined(pair)).alias("key"), joined(k for k in range(blocks) if k not in pair).alias("rest"))
            for n, pair in enumerate(pairs)]
    return F.array(*keys), room + len(pairs).bit_length()


def near_links(prints: DataFrame, distance: int = DISTANCE, group: int = GROUP) -> DataFrame:
    """(a, b): links that join all of ``prints`` (``bits``, distinct) within ``distance`` bits."""
    blocks = distance + 2
    keys, _ = dealt("bits", 64, blocks)
    met = prints.select("bits", F.inline(keys))
    if prints.count() > group:  # else no group can be larger
        again, size = dealt("rest", 64 - 2 * (64 // blocks), blocks)
        large = settled(met.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > group).select("key"))
        whole = met.join(large, "key", "left_anti").select("bits", F.shiftleft("key", size).alias("key"))
        parts = met.join(large, "key", "left_semi").select("bits", F.shiftleft("key", size).alias("first"), F.inline(again))
        met = whole.unionByName(parts.select("bits", (F.col("first") + F.col("key")).alias("key")))
    # The order of signed numbers differs from that of their bits in the first bit alone, so the
    # sign bit is turned before sorting and turned back when read.
    ready = met.select(F.col("key").alias("meet"), F.col("bits").bitwiseXOR(F.lit(-(1 << 63))).alias("turned"))

    def run(batches):
        for group, turned in whole_groups(batches):
            values = turned.view(np.uint64) ^ np.uint64(1 << 63)
            bounds = np.concatenate(([0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]))
            bounds = bounds[np.concatenate(([True], np.diff(bounds) > 0))]
            label = trie_links(values, bounds, distance)
            linked = np.flatnonzero(label != np.arange(len(label)))
            signed = values.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[label[linked]])], names=["a", "b"])

    return (ready.repartition("meet").sortWithinPartitions("meet", "turned").mapInArrow(run, "a long, b long")
            .distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``."""
    prints = settled(fingerprints(docs, shingle))
    classes = settled(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    groups = connected(near_links(classes.select("bits"), distance))
    # Settled, so that the join deals out both sides itself and can split a group of many fingerprints.
    classes = settled(classes.join(groups, classes["bits"] == groups["node"], "left")
                      .select("bits", "first", F.coalesce("root", "bits").alias("group")))
    names = settled(classes.groupBy("group").agg(F.min("first").alias("component_id")))
    named = classes.join(names, "group").select(F.col("bits").alias("of"), "component_id")
    return prints.join(named, prints["bits"] == named["of"]).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
