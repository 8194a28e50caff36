"""Credentials in texts, found by one automaton over all rules in a single pass over the bytes.

Rules are regular expressions without alternatives: characters and character sets, each with an
optional repeat.  All of them together are compiled into one deterministic automaton by subset
construction, minimised, and laid out as an array that maps (state, byte) to the next state.  It
follows each rule up to its shortest match, which keeps the states few.  When a state says that a
match can end here, the rule's own small automata, run backwards and then forwards, give the
leftmost start and the furthest end.

Matches of a rule do not overlap, and one that is too short is dropped together with its text.
A private key is found by its first line; the span goes on over the key itself to its last line, or as
far as the key's characters go if that line is missing.

Defined cases: a null text is an empty one; rules may overlap each other; rows that repeat a
``doc_id`` are scanned each; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickstack.llm.texts import map_texts


class Rule(NamedTuple):
    kind: str
    pattern: str
    least: int = 0  # bytes of the match
    value: int = 0  # bytes after the first ":" or "=", blanks and a quote
    rest: re.Pattern | None = None  # what belongs to the secret after the match


def any_case(word: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


ASSIGNED = r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
#: A private key after its first line.  Up to its last line there may be header fields, quotes, line marks and
#: written-out line ends, but no prose.  Without a last line: header fields, long runs of base64 and a shorter one.
KEY_REST = re.compile(rb"""
    (?: (?!-----|(?:[A-Za-z][a-z]{0,15}[,.:;]?\s{1,2}){8}) [A-Za-z0-9+/=\s\\"'`,.:;<>&\#%*|$_-] )*+ -----END\ [A-Z\ ]*PRIVATE\ KEY-----
  | (?: MARK | Proc-Type:\s*4,ENCRYPTED | DEK-Info:\s*[A-Z0-9-]+(?:,[0-9A-Fa-f]+)? | [A-Za-z-]{1,40}:\ (?:(?!-----)[^\n\\])*+(?:\n|\\n) )*+
    [A-Za-z0-9+/=]{16,}+ (?: MARK*+ [A-Za-z0-9+/=]{16,}+ )*+
    (?: MARK*+ (?: (?:[A-Za-z0-9+/]{4}){0,3} (?:[A-Za-z0-9+/]{4}|[A-Za-z0-9+/]{3}=|[A-Za-z0-9+/]{2}==) (?![A-Za-z0-9+/=])
                 | [A-Za-z0-9+/=]{1,15}\s*\Z ) )?
""".replace(b"MARK", rb"""(?:\\[nrt]|[+/]{1,2}\s|[\s\\"'`,>\#*|])"""), re.VERBOSE)
RULES = (
    *(Rule("assign", any_case(name) + ASSIGNED, value=6) for name in ("password", "passwd", "secret", "token")),
    Rule("assign", any_case("api") + "_?" + any_case("key") + ASSIGNED, value=6),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z\x20]*PRIVATE KEY-----", rest=KEY_REST),
    Rule("code_host", "gh[opsru]_[A-Za-z0-9]+", 40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("cloud", "AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
KINDS = tuple(dict.fromkeys(r.kind for r in RULES))
BASE = ("assign", "access", "hex")
ATOM = re.compile(r"(\[[^\]]+\]|\\x..|\\.|.)(\{\d+,?\}|[+*?])?")
REPEATS = {None: (1, False), "?": (0, False), "+": (1, True), "*": (0, True)}
REDACTED = "[secret]"


@lru_cache(maxsize=None)
def byte_set(atom: str) -> frozenset[int]:
    match = re.compile(atom.encode()).fullmatch
    return frozenset(b for b in range(256) if match(bytes([b])))


def steps_of(pattern: str) -> list[tuple[frozenset[int], bool, bool]]:
    """(bytes, may be skipped, may repeat) for each position of a rule."""
    steps = []
    for atom, repeat in ATOM.findall(pattern):
        least, more = REPEATS[repeat or None] if not repeat.startswith("{") else (int(repeat.strip("{,}")), "," in repeat)
        steps += [(byte_set(atom), False, False)] * (least - 1) + [(byte_set(atom), not least, more)]
    return steps


class Automaton:
    """A minimal deterministic automaton.  ``table[state + byte]`` is the next state (a multiple of 256);
    states from ``accepting`` on end matches of the patterns ``ends[state // 256]``.  State ``start`` begins;
    ``dead`` leads nowhere.  With ``anywhere``, matches may begin at any byte."""

    def __init__(self, patterns: list[list[tuple[frozenset[int], bool, bool]]], anywhere: bool):
        places, final, skips = [], {}, set()  # one number for "k steps done" of each pattern
        starts = []
        for n, steps in enumerate(patterns):
            starts.append(len(places))
            for taken, optional, more in steps:
                if optional:
                    skips.add(len(places))
                places.append((taken, more))
            final[len(places)] = n
            places.append((frozenset(), False))

        def closed(states: set[int]) -> frozenset[int]:
            for s in list(states):
                while s in skips:
                    s += 1
                    states.add(s)
            return frozenset(states)

        classes: dict[tuple, int] = {}
        sets = sorted({taken for taken, _ in places}, key=sorted)
        of_byte = [classes.setdefault(tuple(b in s for s in sets), len(classes)) for b in range(256)]
        sample = [of_byte.index(c) for c in range(len(classes))]
        begin = closed(set(starts))
        found, rows = {begin: 0}, []
        for states in (todo := [begin]):
            row = []
            for byte in sample:
                after = set(begin) if anywhere else set()
                for s in states:
                    if byte in places[s][0]:
                        after.add(s + 1)
                    if s and places[s - 1][1] and byte in places[s - 1][0]:
                        after.add(s)
                to = closed(after)
                if to not in found:
                    found[to] = len(found)
                    todo.append(to)
                row.append(found[to])
            rows.append(row)
        ends = [tuple(sorted(final[s] for s in states if s in final)) for states in todo]
        steps = np.array(rows)
        # States are the same while no byte leads them apart.
        kinds = {e: k for k, e in enumerate(sorted(set(ends)))}  # () comes first: accepting states are last
        block, n = np.array([kinds[e] for e in ends]), 0
        while n != (n := block.max() + 1):
            _, block = np.unique(np.column_stack([block, block[steps]]), axis=0, return_inverse=True)
            block = block.ravel()
        first = np.unique(block, return_index=True)[1]
        self.ends = [ends[i] for i in first]
        self.accepting = 256 * next((k for k, e in enumerate(self.ends) if e), len(first))
        self.table = (256 * block[steps[first]][:, of_byte]).ravel().tolist()
        self.start = 256 * int(block[0])
        self.dead = 256 * int(block[found[frozenset()]]) if frozenset() in found else -1

    def furthest(self, data: bytes) -> int:
        """Length of the longest match at the start of ``data``, 0 if there is none."""
        state, last = self.start, 0
        for n, byte in enumerate(data, 1):
            state = self.table[state + byte]
            if state >= self.accepting:
                last = n
            elif state == self.dead:
                break
        return last


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        steps = [steps_of(r.pattern) for r in rules]
        self.rules = rules
        self.all = Automaton([[*s[:-1], (s[-1][0], False, False)] for s in steps], anywhere=True)
        self.forward = [Automaton([s], anywhere=False) for s in steps]
        self.backward = [Automaton([s[::-1]], anywhere=False) for s in steps]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, by start and then by kind as listed."""
        data = text.encode("utf-8", "replace")
        table, accepting, ends = self.all.table, self.all.accepting, self.all.ends
        state, found, done = self.all.start, [], dict.fromkeys(KINDS, 0)
        for at, byte in enumerate(data):
            state = table[state + byte]
            if state >= accepting:
                for n in ends[state >> 8]:
                    kind = self.rules[n].kind
                    if at >= done[kind]:
                        length = self.backward[n].furthest(memoryview(data)[done[kind] : at + 1][::-1])
                        if length:
                            start = at + 1 - length
                            end = start + self.forward[n].furthest(memoryview(data)[start:])
                            if self.rules[n].rest and (rest := self.rules[n].rest.match(data, end)):
                                end = rest.end()
                            done[kind] = end
                            if self.long_enough(self.rules[n], data[start:end]):
                                found.append((kind, start, end))
        if found and len(data) != len(text):
            # A code point's first byte is none of 0x80 to 0xBF.
            points = np.concatenate(([0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)))
            found = [(kind, int(points[start]), int(points[end])) for kind, start, end in found]
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))

    @staticmethod
    def long_enough(rule: Rule, match: bytes) -> bool:
        if rule.value:
            value = re.split(rb"[:=]", match, maxsplit=1)[1].lstrip(b" ")
            return len(value) - value.startswith((b'"', b"'")) >= rule.value
        return len(match) >= rule.least


@lru_cache(maxsize=1)
def scanner() -> Scanner:
    return Scanner()


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every row of ``docs``: counts and digest
    cover the three general rules, ``spans`` all rules."""
    def one(text):
        spans = scanner().spans(text or "")
        base = [s for s in spans if s[0] in BASE]
        return (*(sum(s[0] == kind for s in base) for kind in BASE), hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans))

    return map_texts(docs, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
                     lambda: lambda texts: [one(t) for t in texts])


def without_secrets(text: str | None) -> str | None:
    """The text with each secret, and secrets that overlap as one, replaced by a mark."""
    parts, at = [], 0
    for _, start, end in scanner().spans(text or ""):
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redacted(text: Column) -> Column:
    """``text`` without its secrets."""
    return F.pandas_udf(lambda texts: texts.map(without_secrets, na_action="ignore"), StringType())(text)
