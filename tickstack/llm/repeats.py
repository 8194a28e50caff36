"""Passages that earlier documents already hold.

Texts are cut into lines and these into sentences.  Each unit is normalised and hashed, and the
digests are grouped over the whole corpus.  The earliest occurrence, by ``doc_id`` and position,
stays; the others are repeats.  Neighbouring repeats form passages, and passages of at least
``MIN_WORDS`` words are removed, so that stock phrases which many documents share stay in place.
Where a script puts no blanks between words, their number is told from that of the letters.
A copied stretch begins and ends inside sentences, which then match nothing: half of one of 50 words
may be lost that way, and the limit allows for it.  Passages keep their offsets in the original text.

A unit that a large share of all documents holds is counted before the shuffle, and the join that
marks its copies is one that adaptive execution splits.

Defined cases: a null or blank text has no units; a repeat inside one document counts like any other;
rows that repeat a ``doc_id`` are one document; those without one take no part, since nothing could
name their passages; an empty table gives an empty result.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstack.llm.texts import map_texts, settled

MIN_WORDS = 25
#: A sentence with its closing marks, or what is left of a line.
UNIT = re.compile(r"[^\s.!?。！？｡][^\n.!?。！？｡]*(?:[.!?]+(?![\s.!?。！？｡])[^\n.!?。！？｡]*)*[.!?。！？｡]*")
#: Letters of scripts that put no blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: So many of these letters count as a word.
LETTERS = 2
UNITS = "array<struct<unit:int,start:int,end:int,words:int,digest:binary>>"


def units(text: str | None) -> list[dict]:
    """The text's units in order, with offsets (end exclusive) and the digest of their lower-cased words."""
    found = []
    for k, m in enumerate(UNIT.finditer(text or "")):
        words = m[0].lower().split()
        digest = xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace"))
        n = len(words) if m[0].isascii() else max(len(words), len(UNSPACED.findall(m[0])) // LETTERS)
        found.append({"unit": k, "start": m.start(), "end": m.end(), "words": n, "digest": digest})
    return found


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, start, end, n_words, first_doc_id): passages to remove, and the first document that
    holds one of their sentences."""
    cut = (map_texts(docs.where(docs["doc_id"].isNotNull()), f"units {UNITS}", lambda: lambda texts: [(units(t),) for t in texts])
           .select("doc_id", F.inline("units")))
    # Settled, so that the join deals out both sides itself and can split a sentence with many copies.
    first = settled(cut.groupBy("digest").agg(F.min(F.struct("doc_id", "unit")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select(F.col("digest").alias("of"), "first"))
    again = (cut.join(first, F.col("digest") == F.col("of"))
             .where((F.col("first.doc_id") != F.col("doc_id")) | (F.col("first.unit") != F.col("unit")))
             .select("doc_id", "unit", "start", "end", "words", F.col("first.doc_id").alias("first_doc_id"))
             .dropDuplicates(["doc_id", "unit"]))
    run = F.col("unit") - F.row_number().over(Window.partitionBy("doc_id").orderBy("unit"))
    return (again.withColumn("run", run).groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
                 F.min("first_doc_id").alias("first_doc_id"))
            .where(F.col("n_words") >= min_words).drop("run"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the ``passages`` cut out of their texts; everything else stays as it was."""
    spans = passages.groupBy(F.col("doc_id").alias("of")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    bounds = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["end"]))
    kept = F.transform(bounds, lambda at, k: F.substring(
        "text", at + 1, F.coalesce(F.get(F.col("spans"), k)["start"], F.length("text")) - at))
    names = docs.columns
    return (docs.join(spans, docs["doc_id"] == spans["of"], "left")
            .select(*(F.when(F.col("spans").isNull(), docs["text"]).otherwise(F.array_join(kept, "")).alias(c)
                      if c == "text" else docs[c] for c in names)))
