"""Line-first cleaning: judge every line, drop those that fail, then judge what is left.

A line fails if it looks like navigation (many short entries between separators), like markup or
decoration (symbols after most words), like shouting (capitals and exclamation marks throughout),
or like boilerplate, if it stutters (words followed by themselves), or if it repeats an earlier line.
Short lines without a closing mark fail too, as menus and headings do.  A document that loses more than
``MAX_LOST`` of its words is rejected, and so is one that fails the base rules: too few words, or too many
in passages that it repeats.

Boilerplate is a line with a known phrase of notices and menus that makes up a good part of it, or, in any
language, a line that many documents share.  Copies of a document share their lines too, but there a line
has the same neighbours each time; boilerplate stands beside other lines in most documents.

Defined cases: a null text has no words and is rejected, as is a blank one; repeated rows are judged
each; an empty table gives an empty result.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstack.llm.texts import SPACES, map_texts

SYMBOLS = "#*$%&|<>"
#: Phrases of notices, menus and forms, in lower case.
PHRASES = ("all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of service", "terms of use",
           "click here", "sign up", "log in", "read more", "subscribe", "enable javascript", "lorem ipsum", "skip to content")
BOILERPLATE = re.compile(r"\b(?:" + "|".join(PHRASES) + r")\b", re.IGNORECASE)
#: A shared line stands in at least so many documents, and in this share of them, and has fewer words than ``LONG``.
SHARED, SHARE, LONG = 10, 0.001, 30
SEPARATORS = re.compile(r"[|»›•·]")
CLOSING = re.compile(r"[.!?:;…\"'”’)\]。！？]\s*$")
WINDOW, MIN_WORDS, MAX_REPEATED = 8, 20, 0.3
MAX_LOST = 0.5
MULTIPLIERS = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that the text holds more than once."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(window):
        runs += hashes[k : k + n] * MULTIPLIERS[k]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[window : window + n] -= again
    return int((np.cumsum(edges) > 0).sum())


def shared_lines(docs: DataFrame) -> frozenset[int]:
    """Digests of the lines that many documents share beside different neighbours.

    Every such line takes up at least ``SHARE`` of the documents, so that there are at most 1 / ``SHARE`` times as many as
    a document has lines on average, however large the corpus is."""
    least = max(SHARED, SHARE * docs.count())
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    beside = lambda i: F.xxhash64(F.get("lines", i))
    placed = F.transform("lines", lambda line, i: F.struct(F.xxhash64(line).alias("line"), beside(i - 1).alias("before"), beside(i + 1).alias("after")))
    single = docs.select(lines.alias("lines")).select(F.inline(placed))
    often = single.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    company = (single.join(often, "line").groupBy("line", "n")
               .agg(F.approx_count_distinct("before").alias("before"), F.approx_count_distinct("after").alias("after")))
    return frozenset(r["line"] for r in company.where(F.greatest("before", "after") > F.col("n") / 2).select("line").toLocalIterator())


def digest(line: str) -> int:
    """The digest that ``shared_lines`` has of a line."""
    value = xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), 42)
    return value - (1 << 64) if value >> 63 else value


def bad_line(line: str, n_words: int, shared: frozenset[int] = frozenset()) -> bool:
    """Whether a line of ``n_words`` words fails a rule; ``shared`` are the digests of lines that many documents have."""
    symbols = sum(line.count(s) for s in SYMBOLS)
    if symbols > 0.2 * n_words + 1:
        return True
    if len(SEPARATORS.findall(line)) > max(2, 0.2 * n_words):
        return True
    if n_words >= 4 and line.count("!") > 0.5 * n_words and line.upper() == line:
        return True
    words = line.split()
    if n_words >= 4 and sum(a == b for a, b in zip(words, words[1:])) > 0.3 * n_words:
        return True
    if n_words < 5 and not CLOSING.search(line):
        return True
    if n_words < LONG and digest(line) in shared:
        return True
    return 4 * sum(len(phrase.split()) for phrase in BOILERPLATE.findall(line)) >= n_words


def judge(text: str | None, shared: frozenset[int] = frozenset()) -> tuple:
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n = len(words)
    seen: set[str] = set()
    n_dup_lines = lost = 0
    for line in text.split("\n"):
        in_line = len(line.encode("utf-8", "replace").split())
        if not in_line:
            continue
        again = line in seen
        seen.add(line)
        n_dup_lines += again
        if again or bad_line(line, in_line, shared):
            lost += in_line
    n_repeat_words = repeated_words(words)
    base_failed = n < MIN_WORDS or 100 * n_repeat_words > 100 * MAX_REPEATED * n
    return (n, len(text) - sum(text.count(s) for s in SPACES), sum(text.count(s) for s in SYMBOLS), n_dup_lines,
            n_repeat_words, base_failed, not base_failed and lost <= MAX_LOST * n, lost)


def clean(text: str | None, shared: frozenset[int] = frozenset()) -> str:
    """The text without its failing and repeated lines."""
    seen: set[str] = set()
    kept = []
    for line in (text or "").split("\n"):
        in_line = len(line.encode("utf-8", "replace").split())
        if in_line and (line in seen or bad_line(line, in_line, shared)):
            continue
        seen.add(line)
        kept.append(line)
    return "\n".join(kept)


def line_quality(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and the verdict ``kept`` for every row of ``docs``; ``lost_words`` is what
    the line rules removed."""
    shared = shared_lines(docs)
    return map_texts(docs, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "base_failed boolean, kept boolean, lost_words long", lambda: lambda texts: [judge(t, shared) for t in texts])
