"""Repairing the structure of damaged conversations at the least cost.

A sound conversation is one optional system turn followed by pairs of a user's and an assistant's turn.
Exports lose turns, repeat them, cut them off or name the wrong speaker.  Each turn can be kept (K), given
another speaker (R) or deleted (D), and an empty turn can be inserted anywhere (I); every edit has an
integer cost.

The cheapest edits are a shortest path through a lattice: a node is a number of turns read and the speaker
of the last turn written.  It is found by the auction algorithm for shortest paths (Bertsekas).  Nodes
have prices.  A path grows from its first node to the neighbour that is cheapest by arc and price; where
the price of the path's last node is below that, it is raised and the path gives the node up again.  Nodes
whose price has converged end a path, so that rows are settled from the last to the first, each in a few
steps.  Converged prices are exact, so that arcs whose cost equals the fall in price (tight arcs) are those
of the cheapest paths, and the first in the alphabet is followed among them.

Defined cases: a turn without a number comes before all others, and turns of equal number are taken in
order of speaker and text; a null text is a blank one; a null role is none; a conversation without turns
has no edits; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickstack.llm.texts import SPACES

#: Last speaker written, and the speakers that may follow: system, user, assistant by initial.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Where a conversation may end.
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
CLOSING = (".", "!", "?")
#: Conversations whose edits a worker remembers, and how many turns these may have.
REMEMBERED, SHORT = 50_000, 32
#: Conversations handed back at a time.
SLICE = 256
REPAIRED = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role:string,text:string>>")
Node = tuple[int, str]


def arcs(turns: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """(edit, cost, next node) from ``node``.  ``turns`` has two characters for each turn: its speaker's initial
    and its fault, b for blank or duplicate, t for truncated."""
    k, last = node
    follows = FOLLOWS[last]
    for speaker in ROLES:
        if speaker in follows:
            yield "I", INSERT, (k, speaker)
    if 2 * k == len(turns):
        return
    yield "D", DELETE, (k + 1, last)
    speaker, fault = turns[2 * k : 2 * k + 2]
    if fault != "b":
        extra = TRUNCATED * (fault == "t")
        if speaker in follows:
            yield "K", extra, (k + 1, speaker)
        for other in ROLES:
            if other in follows:
                yield "R", REROLE + extra, (k + 1, other)


def converged(turns: str) -> dict[Node, int]:
    """The price of every node: the least cost from there to a sound end."""
    n = len(turns) // 2
    prices = dict.fromkeys(((n, last) for last in FOLLOWS), 0)
    settled = {(n, last) for last in COMPLETE}
    for k in range(n, -1, -1):
        if k < n:  # no edit earns anything, so the lowest price of the next turn is one to begin with
            lowest = min(prices[k + 1, last] for last in FOLLOWS)
            prices |= {(k, last): lowest for last in FOLLOWS}
        for last in FOLLOWS:
            path = [(k, last)]
            while path[-1] not in settled:
                cheapest, nearest = min((cost + prices[to], to) for _, cost, to in arcs(turns, path[-1]))
                if prices[path[-1]] < cheapest:
                    prices[path[-1]] = cheapest
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(nearest)
            settled.update(path)
    return prices


def cheapest_edits(turns: str) -> tuple[str, int]:
    """The cheapest edits, the first in the alphabet of those that cost the same, and their cost."""
    prices, end = converged(turns), len(turns) // 2
    node, edits = (0, ""), []
    while node[0] < end or node[1] not in COMPLETE:
        price = prices[node]
        edit, node = min((edit, to) for edit, cost, to in arcs(turns, node) if cost + prices[to] == price)
        edits.append(edit)
    return "".join(edits), prices[0, ""]


def applied(edits: str, turns: list[tuple[str | None, str | None]]) -> list[dict]:
    """The (role, text) turns after ``edits``."""
    out, rest, last = [], iter(turns), ""
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = next(ROLES[speaker] for speaker in FOLLOWS[last] if speaker in ROLES)
        out.append({"role": role, "text": text})
        last = role[0]
    return out


def repair(turns: list[tuple[int | None, str | None, str | None]], solve) -> tuple:
    """The faults of a conversation's (number, role, text) turns, the edits and the repaired turns."""
    seen, faults = set(), []
    for _, role, text in turns:
        words = (text or "").rstrip(SPACES)
        faults.append("b" if not words else "d" if (role, text) in seen else "-" if words.endswith(CLOSING) else "t")
        seen.add((role, text))
    speakers = [(role or " ")[:1] for _, role, _ in turns]
    numbers = {n for n, _, _ in turns if n is not None}
    edits, cost = solve("".join(s + f.replace("d", "b") for s, f in zip(speakers, faults)))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:])), cost, edits,
            applied(edits, [t[1:] for t in turns]))


def repaired(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): ``gaps`` in the numbering,
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours, the ``cost`` of the repair, its edits in
    order (``audit``) and the ``repaired`` turns.  A conversation is one row of the result, so its text has to fit
    into a task's memory."""
    rows = turns.select("conv_id", "turn", "role", "text")
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(REPAIRED).fields])
    types = to_arrow_schema(schema)

    def run(batches):
        remembered = lru_cache(REMEMBERED)(cheapest_edits)
        solve = lambda code: remembered(code) if len(code) <= 2 * SHORT else cheapest_edits(code)
        each = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done = []
        for conversation, own in groupby(each, key=lambda row: row[0]):
            done.append((conversation, *repair([row[1:] for row in own], solve)))
            if len(done) == SLICE:
                yield batch_of(done)
                done = []
        if done:
            yield batch_of(done)

    def batch_of(done):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), types)], schema=types)

    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, schema)
