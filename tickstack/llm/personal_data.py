"""Personal data in texts: plain patterns, and a segment model for what they miss.

The patterns find well-formed e-mail and IP addresses, card numbers that pass their check digit and
international phone numbers.  They miss a number that stands beside another one, a phone number
without its country code and the like.

For those, a semi-Markov conditional random field reads the stretches of text that hold digits or an
``@``.  It scores whole candidate spans by whole-span features (layout, number of digits, the word
before, what touches the span), and dynamic programming over spans of bounded length chooses
boundaries and kinds together.  It is trained in a few seconds by maximum likelihood on lines that
``training_lines`` invents: personal data of each kind, and numbers that are none.

What the model finds is added where no pattern has matched; the patterns' spans always stay.

Defined cases: a null text is an empty one; rows that repeat a ``doc_id`` are read each; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from tickstack.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")
#: Those of numbers.  An address is found from its ``@``, which takes one pass over a text of any kind.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
MAILBOX = string.ascii_letters + string.digits + "._%+-"
BYTES = re.compile(r"[0-9]+(\.[0-9]+){3}")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
TRIGGER = re.compile(r"[0-9@]")
STRETCH = re.compile(r"\S*(?:[\x20\t]\S*[0-9@]\S*)*")
HINTS = {"phone": "phone", "tel": "phone", "call": "phone", "fax": "phone", "mobile": "phone", "card": "card", "visa": "card",
         "ip": "ip", "host": "ip", "version": "none", "page": "none", "order": "none", "isbn": "none", "in": "none"}
#: Digits in the groups of national phone numbers, the first of which begins with 0, as written in Europe.
NATIONAL = ((2, 2, 2, 2, 2), (4, 3, 2, 2), (4, 7), (5, 6), (3, 4, 4))
#: Tokens in a span at most.
LONGEST = 16
#: Layouts whose scores a worker remembers, and how long these may be.
REMEMBERED, LAYOUT = 200_000, 100
SAME_LAYOUT = str.maketrans(string.digits + string.ascii_letters, "9" * 10 + "a" * 52)


def passes_check_digit(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub(r"[^0-9]", "", match)
    if kind == "ip":
        parts = [p.lstrip("0") for p in match.split(".")]
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_check_digit(digits)
    return 8 <= len(digits) <= 15


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each e-mail address."""
    at = 0
    for m in DOMAIN.finditer(text):
        before = text[at : m.start()]
        mailbox = len(before) - len(before.rstrip(MAILBOX))
        at = m.end() if mailbox else m.start() + 1
        if mailbox:
            yield m.start() - mailbox, m.end()


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of valid matches, by kind and start."""
    return [("email", *span) for span in addresses(text)] + [
        (kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in pattern.finditer(text) if valid(kind, m[0])]


def stretches(text: str) -> list[tuple[int, int]]:
    """Blank-separated parts with a digit or ``@``, neighbours joined, as offsets."""
    found, at = [], 0
    while m := TRIGGER.search(text, at):
        start = m.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        at = STRETCH.match(text, m.start()).end()
        found.append((start, at))
    return found


def layout_features(span: str) -> list[str]:
    """What a span looks like, whichever digits and letters it holds."""
    digits = sum(c.isdigit() for c in span)
    layout = re.sub(r"a+", "a", re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]+", "9", span)))
    groups = "-".join(str(min(len(g), 20)) for g in re.findall(r"[0-9]+", span)[:6])
    return ["any", f"digits {min(digits, 20)}", f"groups {groups}" if "@" not in span else "address",
            f"layout {layout}" if "@" not in span else f"dots {min(span.rpartition('@')[2].count('.'), 2)}",
            f"letters {any(c.isalpha() for c in span)} at {'@' in span}"]


def context(text: str, start: int, end: int) -> tuple[int, bool, bool]:
    """Which sides of a span touch letters or digits, whether marks join it to more text, and whether it
    is four numbers that fit a byte each."""
    before, after = text[start - 1 : start] if start else "", text[end : end + 2]
    touches = before.isalnum() + 2 * after[:1].isalnum()
    joined = before != "" and before in "+.-(/@_:=" or after != "" and after[0] in "-@/_" or bool(re.match(r"\.\w", after))
    return touches, joined, bool(BYTES.fullmatch(text, start, end)) and valid("ip", text[start:end])


def context_features(hint: str, touches: int, joined: bool, fits: bool) -> list[str]:
    return [f"touches {touches}", f"joined {joined}", f"hint {hint}", f"bytes {fits}"]


def hint_before(text: str, start: int) -> str:
    """What the last word before a stretch says about it."""
    words = re.findall(r"[^\W\d_]+", text[max(0, start - 24) : start])
    return HINTS.get(words[-1].lower(), "") if words else ""


def candidates(text: str, tokens: list[tuple[int, int]], taken: bytes) -> Iterator[tuple[int, int, int, int]]:
    """Candidate spans over the tokens of a stretch, by first token: (first token, token after the last, start,
    end).  A candidate holds an ``@`` or at least four digits, and no character that is ``taken``."""
    for i, (a, _) in enumerate(tokens):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        digits = at = 0
        for j in range(i, min(i + LONGEST, len(tokens))):
            x, b = tokens[j]
            digits += (b - x) * text[x].isdigit()
            at += text[x] == "@"
            if at > 1 or taken[x]:
                break
            if (digits >= 4 or at) and text[b - 1].isalnum():
                yield i, j + 1, a, b


def tokens_of(text: str, start: int, end: int) -> list[tuple[int, int]]:
    return [m.span() for m in TOKEN.finditer(text, start, end)]


def training_lines(n: int = 400, seed: int = 7) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Invented lines with the spans of personal data in them.  None of it belongs to anyone."""
    rng = random.Random(seed)
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8)))
    byte = lambda: str(rng.randint(0, 255))
    make = {
        "email": [lambda: f"{word()}.{word()}@{word()}.com", lambda: f"{word()}{number(2)}@{word()}{number(1)}.{word()}.com",
                  lambda: f"{word()}@{word()}.org"],
        "ip": [lambda: ".".join(byte() for _ in range(4))],
        "card": [lambda: number(16), lambda: " ".join(number(4) for _ in range(4)), lambda: "-".join(number(4) for _ in range(4))],
        "phone": [lambda: f"+{rng.randint(1, 99)} ({number(3)}) {number(3)}-{number(4)}", lambda: f"({number(3)}) {number(3)}-{number(4)}",
                  lambda: f"{number(3)}-{number(3)}-{number(4)}", lambda: f"+{rng.randint(1, 99)} {number(3)} {number(3)} {number(4)}",
                  *(lambda digits=digits: " ".join(("0" * (k == 0) + number(n - (k == 0))) for k, n in enumerate(digits))
                    for digits in NATIONAL)],
        "none": [lambda: str(rng.randint(1900, 2030)), lambda: f"{rng.randint(1990, 2030)}-{number(2)}-{number(2)}", lambda: f"{number(1)}.{number(1)}.",
                 lambda: f"{number(2)}:{number(2)}:{number(2)}", lambda: f"{number(4)}.{number(2)}", lambda: number(rng.choice((5, 6, 7, 8))),
                 lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40)), lambda: f"{number(1)},{number(3)},{number(3)}",
                 lambda: f"v{number(1)}.{number(2)}.{number(3)}", lambda: f"{word()}@{word()}", lambda: f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}"],
    }
    lines = []
    for _ in range(n):
        text, spans = word(), []
        for _ in range(rng.choice((1, 1, 2))):
            kind = rng.choice((*KINDS, "none", "none"))
            text += rng.choice((" ", " ", f" {word()} "))
            item = rng.choice(make[kind])()
            if kind != "none":
                spans.append((len(text), len(text) + len(item), kind))
            text += item
        lines.append((text + rng.choice(("", ".", ",", "!!", "***", f" {word()}")), spans))
    return lines


def run_sums(n: int, spans: list[tuple], scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-sums over all segmentations of the first k tokens, and of those from k on.  A token outside
    any span scores 0."""
    weight = np.logaddexp.reduce(scores, axis=1) if len(scores) else []
    ahead, back = np.zeros(n + 1), np.zeros(n + 1)
    by_end = sorted(range(len(spans)), key=lambda k: spans[k][1])
    by_start = sorted(range(len(spans)), key=lambda k: -spans[k][0])
    for t in range(1, n + 1):
        ahead[t] = ahead[t - 1]
        while by_end and spans[by_end[0]][1] == t:
            k = by_end.pop(0)
            ahead[t] = np.logaddexp(ahead[t], ahead[spans[k][0]] + weight[k])
    for t in range(n - 1, -1, -1):
        back[t] = back[t + 1]
        while by_start and spans[by_start[0]][0] == t:
            k = by_start.pop(0)
            back[t] = np.logaddexp(back[t], back[spans[k][1]] + weight[k])
    return ahead, back


@lru_cache(maxsize=1)
def trained(rounds: int = 12, rate: float = 0.5, decay: float = 1e-3) -> dict[str, list[float]]:
    """Weights of each feature for each kind, by stochastic gradient ascent on the likelihood."""
    names: dict[str, int] = {}
    cases = []
    for text, truth in training_lines():
        right = {(a, b): KINDS.index(kind) for a, b, kind in truth}
        for start, end in stretches(text):
            tokens, hint = tokens_of(text, start, end), hint_before(text, start)
            n, spans = len(tokens), list(candidates(text, tokens, bytes(len(text))))
            if spans:
                rows = np.array([[names.setdefault(f, len(names)) for f in
                                  layout_features(text[a:b]) + context_features(hint, *context(text, a, b))] for _, _, a, b in spans])
                target = np.zeros((len(spans), len(KINDS)))
                for k, s in enumerate(spans):
                    if (s[2], s[3]) in right:
                        target[k, right[s[2], s[3]]] = 1
                cases.append((n, spans, rows, target))
    weights, squares = np.zeros((len(names), len(KINDS))), np.full((len(names), len(KINDS)), 1e-6)
    for _ in range(rounds):
        for n, spans, rows, target in cases:
            scores = weights[rows].sum(axis=1)
            ahead, back = run_sums(n, spans, scores)
            outside = np.array([ahead[s[0]] + back[s[1]] - ahead[n] for s in spans])
            step = np.zeros_like(weights)
            np.add.at(step, rows, (target - np.exp(np.minimum(scores + outside[:, None], 0)))[:, None, :])
            squares += step**2
            weights += rate * (step - decay * weights * (step != 0)) / np.sqrt(squares)
    return {name: weights[k].tolist() for name, k in names.items()}


def scorer(weights: dict[str, list[float]]) -> Callable[[str, str, int, int], tuple[float, int]]:
    """The function that gives a candidate's best score and kind.  A feature never seen in training costs 1."""
    def total(features: list[str]) -> list[float]:
        known = [weights[f] for f in features if f in weights]
        return [sum(w[k] for w in known) - len(features) + len(known) for k in range(len(KINDS))]

    by_layout = lru_cache(REMEMBERED)(lambda span: total(layout_features(span)))
    by_context = lru_cache(None)(lambda *seen: total(context_features(*seen)))  # a few hundred at most

    def score(text: str, hint: str, start: int, end: int) -> tuple[float, int]:
        span = text[start:end].translate(SAME_LAYOUT)
        own = by_layout(span) if len(span) <= LAYOUT else total(layout_features(span))
        return max((x + y, k) for k, (x, y) in enumerate(zip(own, by_context(hint, *context(text, start, end)))))

    return score


def model_spans(text: str, score: Callable, taken: bytes) -> list[tuple[str, int, int]]:
    """The best segmentation's spans outside what is ``taken``, by dynamic programming over each stretch."""
    found = []
    for start, end in stretches(text):
        tokens, hint = tokens_of(text, start, end), hint_before(text, start)
        ending: dict[int, list] = {}
        for i, j, a, b in candidates(text, tokens, taken):
            value, kind = score(text, hint, a, b)
            if value > 0:
                ending.setdefault(j, []).append((value, i, kind, a, b))
        if not ending:
            continue
        best: list[tuple[float, tuple | None]] = [(0.0, None)]
        for t in range(1, len(tokens) + 1):
            best.append(max([(best[t - 1][0], None), *((best[s[1]][0] + s[0], s) for s in ending.get(t, ()))], key=lambda x: x[0]))
        t = len(tokens)
        while t:
            chosen = best[t][1]
            if chosen:
                found.append((KINDS[chosen[2]], chosen[3], chosen[4]))
            t = chosen[1] if chosen else t - 1
    return found


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_spans(text: str, score: Callable) -> tuple[list, list]:
    """The patterns' spans, and these with the model's further ones."""
    if not TRIGGER.search(text):
        return [], []
    base = pattern_spans(text)
    taken = bytearray(len(text))
    for _, start, end in base:
        taken[start:end] = b"\1" * (end - start)
    return base, sorted(base + model_spans(text, score, taken), key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for every row of ``docs``: counts and
    digest cover the patterns, ``spans`` the model's finds too."""
    weights = trained()

    def one(text, score):
        base, spans = personal_spans(text or "", score)
        return (*(sum(s[0] == kind for s in base) for kind in KINDS), hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans))

    def start():
        score = scorer(weights)
        return lambda texts: [one(t, score) for t in texts]

    return map_texts(docs, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", start)
