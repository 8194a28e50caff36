"""The corpus operators applied to the tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm import (alignment, hamming_search, language, line_quality, mixing, packing, personal_data, repeats, secret_scan,
                           sharding, simhash, token_counts)

#: Neighbours that a search returns.
NEIGHBOURS = 10


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that an earlier document holds already, with their offsets."""
    return repeats.repeated_passages(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(documents(spark, data_dir), tokenizers or os.environ["TOKENIZER_DIR"]))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources takes of each document."""
    mixed = mixing.mix_sources(documents(spark, data_dir), F.struct("doc_id"), mixing.plainness())
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return line_quality.line_quality(documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors to every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return hamming_search.nearest(vectors, vectors.where("id % 100 = 0"), NEIGHBOURS)


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(documents(spark, data_dir), f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(language.labelled_sample(docs, ~held_out))
    found = language.predict(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.find_personal_data(documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials."""
    return secret_scan.find_secrets(documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order, dealt out to shards of equally many."""
    placed = sharding.sharded(sharding.shuffled(documents(spark, data_dir)))
    text = F.coalesce("row.text", F.lit(""))
    return placed.select("row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_links(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return alignment.align_tokens(documents(spark, data_dir), tokenizers or os.environ["TOKENIZER_DIR"])
