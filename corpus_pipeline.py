"""From raw documents to packed training sequences.

Each stage of ``STAGES`` takes (spark, docs, folder of the input tables) and returns a DataFrame that
is written as Parquet and read again as the next stage's documents.  All but the last return the
columns of ``documents``.

1. ``languages``        drops documents that are in no language, without text or without a letter, and
                        names the language of those that come without one, if others have theirs
2. ``near_duplicates``  keeps one document, the one with the smallest id, of each group of near copies
3. ``secrets``          replaces credentials in the texts by a mark
4. ``mix``              takes each source to its target weight, to the nearest whole document; repeated
                        epochs repeat documents
5. ``sequences``        tokenises the documents and packs them into sequences

Rows without a ``doc_id`` pass the second stage as they are, since nothing can name them; rows that
repeat a ``doc_id`` are one document there.  An empty table passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm import language, mixing, packing, secret_scan, simhash
from tickstack.workspace import run_dir


def languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = language.fit(language.labelled_sample(docs, F.lit(True)))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    row = docs.select(F.struct("*").alias("row"), "text")
    told = language.predict(row, model, keep=("row",)).where(F.col("lang_pred") != language.UNKNOWN)
    return told.select(*(F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    named = docs.where(F.col("doc_id").isNotNull())
    kept = simhash.near_duplicates(named).where("doc_id = component_id").select("doc_id").distinct()
    # One copy of rows that repeat an id; the join has brought them together already.
    single = named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    clean = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.realised(mixing.whole_documents(mixing.mix_sources(docs, F.struct("*"), mixing.plainness())))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(packing.token_pieces(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("languages", languages),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mix", mix),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
