"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled text.  A document is
parsed greedily into the longest phrases that occur in that text.  The better the language fits,
the longer its phrases and the fewer it needs; the language with the fewest phrases per letter,
weighed by the bits that one phrase costs, wins.

The labelled text is a bounded sample of rows: ``SAMPLE_DOCS`` documents of each language, fewer where there are so many
languages that they would exceed ``SAMPLE_TOTAL``, in hash order, those of up to ``USUAL`` characters first.  Each is read
whole, as are the documents to classify, and every letter in them counts.

An automaton has few transitions for each of its states, whatever the alphabet.  They are kept in one array in
which the rows of all states overlap without touching (row displacement), so that a model takes some hundred bytes
for each letter of the sample.  Tasks parse many stretches of text side by side: texts are laid out in lanes of
``LANE`` letters, and a few array look-ups advance all lanes by a letter.

Defined cases: null texts and texts without a letter are ``und`` with score 0; a letter that a
language's sample lacks counts as two phrases, since it has to be spelled out; equal languages go to the first in name order; without any
labelled text every document is ``und``; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import random
from array import array
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstack.llm.texts import map_texts

#: Labelled rows to learn from: of each language, and of all together.
SAMPLE_DOCS, SAMPLE_TOTAL = 25, 1000
#: Characters up to which a labelled row is not put behind shorter ones.
USUAL = 4000
LANE = 256
UNKNOWN = "und"


class Automaton(NamedTuple):
    """The suffix automaton of a text.  State ``s`` has a transition by letter ``c`` if ``owner[base[s] + c]`` is ``s``, to
    ``target[base[s] + c]``.  The last state is that before a phrase and has none; ``first[c]`` is where a phrase that
    begins with ``c`` leads."""
    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    first: np.ndarray


class Model(NamedTuple):
    letters: str
    languages: list[str]
    automata: list[Automaton]
    bits: list[float]


def labelled_sample(docs: DataFrame, usable: Column, docs_per_language: int = SAMPLE_DOCS, total: int = SAMPLE_TOTAL) -> dict[str, str]:
    """Text of each language from the rows of ``docs`` that are ``usable`` and have a ``lang``.  With more than ``total``
    languages, those with the most such rows are learned."""
    rows = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    names = [r["lang"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(total).collect()]
    each = min(docs_per_language, total // max(1, len(names)))
    long = F.greatest(F.length("text"), F.lit(USUAL))
    order = Window.partitionBy("lang").orderBy("long", "draw", "doc_id")
    drawn = (rows.select("lang", "doc_id", "text", long.alias("long"), F.xxhash64("doc_id").alias("draw"))
             .withColumn("n", F.row_number().over(order)).where(F.col("n") <= each))
    texts: dict[str, list[str]] = {name: [] for name in sorted(names)}
    for r in drawn.where(F.col("lang").isin(names)).orderBy("lang", "n").select("lang", "text").toLocalIterator():
        texts[r["lang"]].append(r["text"])
    return {lang: " ".join(parts) for lang, parts in texts.items()}


def spell(text: str, codes: np.ndarray) -> np.ndarray:
    """The text's letters as numbers; each run of other characters is one gap (0)."""
    found = codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] != 0) | (found[:-1] != 0)
    return found[keep]


def letter_codes(letters: str) -> np.ndarray:
    """0 for what is no letter, 1 for letters that no sample has, then one number for each of ``letters``."""
    codes = alphabetic().astype(np.int32)
    codes[[ord(c) for c in letters]] = np.arange(2, 2 + len(letters))
    return codes


@lru_cache(maxsize=1)
def alphabetic() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def automaton(text: np.ndarray, width: int) -> Automaton:
    """The suffix automaton of ``text``, whose letters are below ``width``."""
    nexts, link, longest, last = [{}], [-1], [0], 0
    for letter in text.tolist():
        new = len(nexts)
        nexts.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and letter not in nexts[at]:
            nexts[at][letter] = new
            at = link[at]
        if at < 0:
            continue
        other = nexts[at][letter]
        if longest[other] == longest[at] + 1:
            link[new] = other
            continue
        copy = len(nexts)
        nexts.append(dict(nexts[other]))
        longest.append(longest[at] + 1)
        link.append(link[other])
        link[new] = link[other] = copy
        while at >= 0 and nexts[at].get(letter) == other:
            nexts[at][letter] = copy
            at = link[at]
    return displaced(nexts, width)


def displaced(nexts: list[dict[int, int]], width: int) -> Automaton:
    """The transitions of all states in one array.  States with the most find room first, at places tried at random."""
    rng = random.Random(1)
    room = 3 * sum(map(len, nexts)) + width
    base, owner, target = np.zeros(len(nexts) + 1, np.int32), array("i", [-1]) * (room + width), array("i", [0]) * (room + width)
    for state in sorted(range(len(nexts)), key=lambda s: -len(nexts[s])):
        after = nexts[state]
        at = rng.randrange(room)
        while any(owner[at + letter] >= 0 for letter in after):
            at = rng.randrange(room)
        base[state] = at
        for letter, to in after.items():
            owner[at + letter], target[at + letter] = state, to
    first = np.full(width, len(nexts), np.int32)
    first[list(nexts[0])] = list(nexts[0].values())
    return Automaton(base, np.array(owner, np.int32), np.array(target, np.int32), first)


def fit(samples: dict[str, str]) -> Model:
    letters = "".join(sorted({c for text in samples.values() for c in text.lower() if c.isalpha()}))
    codes, width = letter_codes(letters), len(letters) + 2
    spelled = [spell(text, codes) for text in samples.values()]
    return Model(letters, list(samples), [automaton(s, width) for s in spelled], [math.log2(len(s) + 1) for s in spelled])


def phrases(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Phrases that each text (row) needs in each language (column)."""
    of, lanes = zip(*((k, text[at : at + LANE]) for k, text in enumerate(texts) for at in range(0, len(text), LANE)))
    lengths = np.array([len(lane) for lane in lanes])
    order = np.argsort(-lengths, kind="stable")  # the longest first: those still being read are a prefix
    laid = np.zeros((LANE, len(lanes)), np.int32)
    for column, lane in enumerate(order):
        laid[: lengths[lane], column] = lanes[lane]
    reading = len(lanes) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), "right")
    needed = np.zeros((len(texts), len(model.languages)))
    for k, (base, owner, target, first) in enumerate(model.automata):
        state, begun = np.full(len(lanes), len(base) - 1, np.int32), np.zeros(len(lanes), np.int64)
        for letters, n in zip(laid, reading):
            letters, at = letters[:n], state[:n]
            place = base[at] + letters
            goes_on = owner[place] == at
            at = np.where(goes_on, target[place], first[letters])
            begun[:n] += ~goes_on + (at == len(base) - 1).astype(np.int64)
            state[:n] = at
        needed[:, k] = np.bincount(np.array(of)[order], begun, len(texts))
    return needed


def predict(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` plus ``lang_pred`` and ``score``: by what share the best language needs fewer bits
    than the next best."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        codes = letter_codes(model.letters)
        bits = np.array(model.bits)

        def work(texts):
            spelled = [spell(t or "", codes) for t in texts]
            found = [(UNKNOWN, 0.0)] * len(texts)
            some = [i for i, s in enumerate(spelled) if s.any()] if model.languages else []
            if some:
                cost = phrases(model, [spelled[i] for i in some]) * bits
                for i, row in zip(some, cost):
                    best, *others = np.sort(row)
                    found[i] = (model.languages[int(row.argmin())], float(1 - best / others[0]) if others else 1.0)
            return found

        return work

    return map_texts(docs, "lang_pred string, score double", start, keep)
