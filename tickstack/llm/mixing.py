"""Mixing the sources of a corpus to target weights by weighted sampling.

Every source gets a target in words.  A source whose target exceeds its size is first taken
whole, as often as it fits (complete epochs).  The remaining fraction is sampled without
replacement: each document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis), and documents are taken in key order until the words left are used up.
The document on that boundary gives only its first words, so that sources meet their targets;
``whole_documents`` takes it whole or not at all instead.

Sampling a source does not sort it in one task.  Keys fall into ranges, ``SLOTS`` for each doubling;
the sizes of the ranges, a small table, give every range its running total, and only within a range
are documents sorted.  A quality weight only moves keys along that scale, so that no range holds more
than 1 / (3 * SLOTS) or so of its source, whatever the weights are.  Keys are drawn from the id and the
text together, so that many documents without an id do not share one.

Defined cases: a null or blank text has size 0 and is never taken; a null source is a source of its
own, last in order; documents with equal keys are taken smallest size first; rows that repeat a
``doc_id`` are separate documents; a null quality counts as 1, one of zero or less as very little;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
WEIGHTS = (3, 1, 2)
#: Ranges of sampling keys per doubling.  A source of ten billion documents has some three million in the fullest.
SLOTS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``target`` words for every row (source, source_size) of ``sizes``, one row per source.

    ``share`` times all words are shared by weight; weights repeat over the sources in code point
    order.  No target exceeds ``most`` times its source: what is cut off is shared again by weight
    among the others.  The level at which that settles is the largest of (words left / weight left)
    when sources are filled in order of their limit per weight."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    place = (F.row_number().over(in_order) - 1) % len(weights) + 1
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", F.greatest("target", F.lit(0.0)).alias("target"))
    )


def plainness(text: str = "text") -> Column:
    """A quality weight from 0 to 1 that falls steeply with the share of symbols in a text."""
    plain = F.length(F.translate(text, "#*$%&|<>!", ""))
    return F.pow(plain / F.greatest(F.length(text), F.lit(1)), F.lit(8))


def keyed(docs: DataFrame, row: Column, quality: Column | None = None, seed: int = 42) -> DataFrame:
    """(row, source, size, place, slot): each document's words, its sampling key and the key's range."""
    quality = F.lit(1.0) if quality is None else F.greatest(F.coalesce(quality.cast("double"), F.lit(1.0)), F.lit(1e-6))
    rows = docs.select(
        row.alias("row"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        quality.alias("quality"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"))
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / F.lit(float(2**52))  # never 0 or 1
    return (rows.withColumn("place", -F.log(uniform) / F.col("quality"))
            .withColumn("slot", F.floor(F.log2("place") * SLOTS)).drop("draw", "quality"))


def mix_sources(docs: DataFrame, row: Column, quality: Column | None = None, weights: tuple[int, ...] = WEIGHTS,
                share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """One row per document of ``docs``: ``row`` (what the caller wants to keep of it), ``size`` in
    words, ``source_size``, its source's ``target`` and ``taken``, the words that the mix takes of
    it, repeats counted."""
    rows = keyed(docs, row, quality, seed)
    slots = rows.groupBy("source", "slot").agg(F.sum("size").alias("words"))
    sizes = slots.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (slots.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
             .join(targets, F.col("source").eqNullSafe(F.col("of")))
             .select(F.col("source").alias("of"), F.col("slot").alias("at"), "before", "source_size", "target"))

    size, whole = F.col("size"), F.col("source_size")
    within = Window.partitionBy("source", "slot").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(whole > 0, F.floor(F.col("target") / whole)).otherwise(0)
    rest = F.round(F.col("target") - epochs * whole) - F.col("before") - F.coalesce(F.sum("size").over(within), F.lit(0))
    taken = epochs * size + F.greatest(F.lit(0), F.least(size, rest.cast("long")))
    return (rows.join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at")))
            .select("row", "size", "source_size", "target", taken.cast("long").alias("taken")))


def whole_documents(mixed: DataFrame) -> DataFrame:
    """``mixed`` without documents taken in part: the one on a source's boundary is taken whole or not at
    all, whichever is nearer to the target."""
    times = F.round(F.col("taken") / F.col("size"))
    return mixed.withColumn("taken", F.when(F.col("taken") > 0, (times * F.col("size")).cast("long")).otherwise(0))


def realised(mixed: DataFrame) -> DataFrame:
    """The documents of a mix (``row`` must hold the whole document): each as often as it was taken
    whole, then its first words if it was taken in part, with ``n_chars`` to match."""
    copies = F.expr("taken div size").cast("int")
    words = (F.col("taken") % F.col("size")).cast("int")
    head = F.array_join(F.slice(F.split("row.text", WORD_END, words + 1), 1, words), "")
    parts = F.concat(F.array_repeat(F.lit(0), copies), F.when(words > 0, F.array(words)).otherwise(F.array().cast("array<int>")))
    out = mixed.where("taken > 0").select("row", F.when(words > 0, head).alias("head"), F.explode(parts).alias("cut"))
    whole = F.col("cut") == 0
    text = F.when(whole, F.col("row.text")).otherwise(F.col("head"))
    columns = mixed.schema["row"].dataType.names
    changed = {"text": text, "n_chars": F.when(whole, F.col("row.n_chars")).otherwise(F.length("head").cast("long"))
               if "n_chars" in columns else None}
    return out.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns))
