"""Token counts of documents under a lower-casing word-piece vocabulary.

Most words are tokens of their own, and for those nothing has to be merged.  Which vocabulary
strings encode alone as exactly one token is proved once per worker, by encoding each of them.
A text is then cut at spaces, which no token crosses; each stretch is split into pre-tokens, and
those found among the proven strings count 1.  Only the rest goes through the tokenizer's merges.
Counts of stretches are remembered in a table of bounded size.

Texts that hold one of the vocabulary's special strings go to the tokenizer whole.

Defined cases: a null text counts as empty, with 0 bytes and 0 tokens; rows that repeat a
``doc_id`` are counted each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickstack.llm.texts import map_texts

LIMIT = 2048
#: Stretches remembered by a worker.
REMEMBERED = 500_000


class Counter:
    """Counts tokens as ``tokenizer`` does, without begin and end tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one task, one core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = self.proven()
        self.seen: dict[str, int] = {}

    def proven(self) -> frozenset[str]:
        """The vocabulary strings, as pre-tokens, that the merges leave in one piece."""
        tokenize, suffix = self.tokenizer.model.tokenize, "</w>"
        words = (v.removesuffix(suffix) for v in self.tokenizer.get_vocab() if v.endswith(suffix) and v not in self.special)
        return frozenset(w for w in words if w and len(tokenize(w)) == 1)

    def stretch(self, text: str) -> int:
        """Tokens of a text without special strings."""
        ready = self.tokenizer.normalizer.normalize_str(text)
        pre_tokens = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(ready)]
        return sum(1 if p in self.whole else len(self.tokenizer.model.tokenize(p)) for p in pre_tokens)

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        total, seen = 0, self.seen
        # Equal after composing characters and lower-casing: fewer stretches to remember.
        for part in lowered(unicodedata.normalize("NFC", text)).split(" "):
            n = seen.get(part)
            if n is None:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                n = seen[part] = self.stretch(part)
            total += n
        return total


def lowered(text: str) -> str:
    """Lower case letter by letter: ``str.lower`` alone treats a sigma at a word's end differently."""
    return text.lower() if "Σ" not in text else "σ".join(part.lower() for part in text.split("Σ"))


@lru_cache(maxsize=1)
def counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``; ``tokenizer`` is a JSON file
    that every executor can read."""
    def start():
        count = counter(tokenizer).count

        def one(text):
            text = text or ""
            n = count(text)
            return len(text.encode("utf-8", "replace")), n, n > limit

        return lambda texts: [one(t) for t in texts]

    return map_texts(docs, "n_bytes long, n_tokens long, over_limit boolean", start)
