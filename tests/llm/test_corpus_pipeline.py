"""The stages from raw documents to sequences, on small rows made up for the tests."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tickstack.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def rows():
    import random
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(6)) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(60)) + "." for _ in range(40)]
    texts += [texts[0], texts[1], None, "", "123 456", "token = 'abcdef123456' " + texts[5][::-1]]
    return [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]


def test_stages_keep_columns_and_clean_documents(spark):
    docs = spark.createDataFrame(rows(), DOCS)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").cache()
        seen[name] = docs.collect()
        if name != "sequences":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = lambda name: sorted({r["doc_id"] for r in seen[name]})
    assert ids("languages") == [*range(42), 45]
    assert ids("near_duplicates") == [*range(40), 45]
    assert "[secret]" in {r["doc_id"]: r["text"] for r in seen["secrets"]}[45]
    assert max(r["offset"] + r["length"] for r in seen["sequences"]) <= 2048


def test_stages_take_empty_tables_nulls_and_repeated_rows(spark):
    empty = spark.createDataFrame([], DOCS + ", row string")
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "A text of no id.", None, None, 1), *[(7, "Twice the same row.", None, None, 2)] * 2], DOCS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
        n = stage(spark, odd, "").count()
        assert n == {"languages": 3, "near_duplicates": 3, "mix": n}.get(name, 4), name


def test_run_on_a_folder(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.count() > 100 and packed.where("offset + length > 2048").count() == 0


def test_missing_languages_are_filled_in(spark):
    english, german = "The weather was fine and they walked through the woods.", "Das Wetter war gut und sie gingen durch den Wald."
    rows = [(k, (english, german)[k % 2], ("en", "de")[k % 2], "s", 50) for k in range(20)]
    rows += [(20, "They walked and the weather was fine.", None, "s", 37), (21, "Sie gingen durch den Wald und das Wetter war gut.", None, "s", 49),
             (22, german, "en", "s", 50)]
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.languages(spark, spark.createDataFrame(rows, DOCS), "").collect()}
    assert got == {k: lang for k, _, lang, *_ in rows} | {20: "en", 21: "de"}


def test_mix_takes_documents_whole(spark):
    texts = {k: " ".join(f"w{k}" for _ in range(7 + 90 * (k % 5))) for k in range(60)}
    rows = [(k, t, "en", f"s{k % 3}", len(t)) for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, (60, "", "en", "s0", 0)], DOCS)
    got = corpus_pipeline.mix(spark, docs, "").collect()
    assert all(r["text"] == texts[r["doc_id"]] and r["n_chars"] == len(r["text"]) for r in got)
    targets = {r["source"]: r["target"] for r in mixing.mix_sources(docs, F.struct("source")).select("row.source", "target").distinct().collect()}
    for source, target in targets.items():
        assert abs(sum(len(r["text"].split()) for r in got if r["source"] == source) - target) <= 367 / 2 + 1
