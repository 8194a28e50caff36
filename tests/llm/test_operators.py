"""The corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstack.llm import (hamming_search, language, line_quality, mixing, packing, personal_data, repeats, secret_scan, simhash,
                           token_counts)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD = re.compile("[^\x20\x09-\x0d]+")
#: Texts that tend to break text code: none, blank, odd spaces, other scripts, special strings, one long word.
ODD = [None, "", " \t\n", "a", "One.", "İSTANBUL ΣΊΣΥΦΟΣ ΟΔΟΣ", "été  x\x1cy z", "line one\r\nline\x0btwo\x0cthree",
       "<|endoftext|> and <|startoftext|>hello<|endoftext|>", "日本語のテキスト。全部 one", "👩‍👩‍👧 ½ ² Ⅷ ٣", "x" * 5000, "it's  we'll   DON'T\n\n\n end  "]


def made_up(n, seed=3):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    texts = [*ODD]
    for _ in range(n):
        texts.append(rng.choice((" ", " ", "  ", "\n")).join(rng.choice(vocabulary) for _ in range(rng.randint(1, 300))).capitalize() + ".")
    texts += texts[-5:]
    return [(k, t, "en", rng.choice(("a", "a", "a", "b", "é", "Z", None)), len(t or "")) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up(120)


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns that operators compute themselves are there already, with other contents.
    clash = {c: F.lit("x") for c in ("size", "target", "taken", "row", "bits", "kept", "slot", "piece", "start", "length", "spans", "of")}
    return spark.createDataFrame(rows, DOCS).repartition(3).withColumns(clash)


OPERATORS = {
    "repeats": repeats.repeated_passages,
    "packing": lambda d: packing.pack(packing.token_pieces(d, TOKENIZERS)),
    "mixing": lambda d: mixing.mix_sources(d, F.struct("doc_id"), mixing.plainness()),
    "quality": line_quality.line_quality,
    "search": lambda d: hamming_search.nearest(*[d.select(F.col("doc_id").alias("id"), F.array("n_chars", "doc_id").alias("vector"))] * 2, 3),
    "tokens": lambda d: token_counts.count_tokens(d, f"{TOKENIZERS}/word_bpe_49k.json"),
    "language": lambda d: language.predict(d, language.fit(language.labelled_sample(d, F.lit(True)))),
    "simhash": simhash.near_duplicates,
    "personal data": personal_data.find_personal_data,
    "secrets": secret_scan.find_secrets,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_and_null_rows(spark, name):
    empty = spark.createDataFrame([], DOCS)
    assert OPERATORS[name](empty).count() == 0
    nulls = spark.createDataFrame([(None,) * 5, (None,) * 5, (1, None, None, None, None), (2, "Some text.", None, None, 10), (2, "Some text.", None, None, 10)], DOCS)
    n = OPERATORS[name](nulls).count()
    assert n == {"repeats": 0, "search": 2}.get(name, 5)


def test_token_pieces_and_packing(docs, rows):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    length = 64
    want = {}
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % length or length
        for k, (a, b) in enumerate([(0, first), *((a, a + length) for a in range(first, len(ids), length))]):
            want[doc_id, k] = (a, b - a, zlib.crc32(struct.pack(f"<{b - a}I", *ids[a:b])))
    got = packing.pack(packing.token_pieces(docs, TOKENIZERS, length), length).collect()
    assert len(got) == len(want)
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in got} == want
    places = defaultdict(list)
    for r in got:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in places.values():
        at = 0
        for offset, n in sorted(spans):
            assert offset == at
            at += n
        assert at <= length
    assert len(places) <= -(-sum(n for _, n, _ in want.values()) // length) + 2


def test_fullest_combination_is_optimal():
    rng = random.Random(5)
    for _ in range(200):
        length = rng.randint(5, 40)
        counts = dict(Counter(rng.randint(1, length) for _ in range(rng.randint(1, 12))))
        sums = {max(counts)}
        items = list(Counter(counts).elements())
        items.remove(max(counts))
        for n in items:
            sums |= {s + n for s in sums if s + n <= length}
        chosen = packing.fullest(counts, length)
        assert all(n <= counts[size] for size, n in chosen.items())
        assert sum(size * n for size, n in chosen.items()) == max(sums)
        packed = Counter()
        for combination, times in packing.patterns(counts, length):
            packed.update({size: n * times for size, n in combination.items()})
        assert packed == counts


def test_mix_meets_targets(docs, rows):
    sizes = {d: len(WORD.findall(t or "")) for d, t, *_ in rows}
    of = {d: s for d, _, _, s, _ in rows}
    whole = Counter()
    for d, n in sizes.items():
        whole[of[d]] += n
    order = sorted((s for s in whole if s is not None), key=lambda s: s.encode()) + [None]
    weight = dict(zip(order, (3, 1, 2) * len(order)))
    target, left, free = {}, 1.5 * sum(sizes.values()), set(order)
    while True:  # share, stop at the limit, share the excess again
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > 2 * whole[s]}
        if not above:
            break
        target |= {s: 2 * whole[s] for s in above}
        left, free = left - sum(2 * whole[s] for s in above), free - above
    target |= {s: level * weight[s] for s in free}
    got = OPERATORS["mixing"](docs).collect()
    assert {r["row"]["doc_id"]: r["size"] for r in got} == sizes
    taken = Counter()
    for r in got:
        source = of[r["row"]["doc_id"]]
        assert r["source_size"] == whole[source] and r["target"] == pytest.approx(target[source])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    assert sorted(got) == sorted(OPERATORS["mixing"](docs.repartition(7)).collect())


def test_mix_realised_gives_the_words_taken(spark, rows):
    plain = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(plain, F.struct("*"), seed=1)
    want = {r["row"]["doc_id"]: (r["taken"], r["size"]) for r in mixed.collect()}
    got, texts = defaultdict(list), dict((r[0], r[1]) for r in rows)
    made = mixing.realised(mixed)
    assert made.columns == plain.columns
    for r in made.collect():
        got[r["doc_id"]].append(r["text"])
        assert texts[r["doc_id"]].startswith(r["text"]) and r["n_chars"] == len(r["text"])
    assert {d: sum(len(WORD.findall(t)) for t in ts) for d, ts in got.items()} == {d: t for d, (t, _) in want.items() if t}


def test_sampling_favours_quality(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'w w w w w' text", "'s' source", "id % 2 odd")
    got = mixing.mix_sources(docs, F.struct("odd"), F.when(F.col("odd") == 1, 4.0).otherwise(1.0), share=0.5)
    taken = {r["odd"]: r["n"] for r in got.groupBy("row.odd").agg(F.sum("taken").alias("n")).collect()}
    assert taken[0] + taken[1] == 10000 and taken[1] > 2 * taken[0]


def test_low_quality_documents_do_not_share_a_range(spark):
    """Most documents of a source have little weight; no task may have to sort a large share of them."""
    docs = spark.range(50_000).selectExpr("id doc_id", "'w' text", "'s' source", "if(id % 10 = 0, 1.0, 0.001) quality")
    plan = mixing.keyed(docs, F.struct("doc_id"), F.col("quality"))
    assert plan.groupBy("source", "slot").count().agg(F.max("count")).first()[0] < 50


def test_token_counts(docs, rows):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in OPERATORS["tokens"](docs).collect()}
    for doc_id, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert got[doc_id] == (len((text or "").encode()), n, n > 2048), text


def test_quality_counts(docs, rows):
    stutter = ("The same eight words come here once again and " * 3, "Menu | Home | News | Contact | About | Help | Jobs | Login | Shop\n" * 3)
    cases = [*(t for _, t, *_ in rows), *stutter]
    for text in cases:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))
        assert line_quality.judge(text)[:5] == want
        assert line_quality.judge(text)[5] == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


@pytest.mark.parametrize("line", ["Home | News | Sport | Weather | Shop | Jobs", "buy### now*** this$$$ one%%% here&&& today###", "BUY!! NOW!! ALL!! OF!! IT!!",
                                  "Products", "We use data, see our privacy policy.", "so so so so very very very very good good good"])
def test_lines_that_fail(line):
    good = "A plain sentence with enough words stands on a line of its own, and then another one follows it here."
    assert line_quality.bad_line(line, len(line.split()))
    assert line_quality.clean(f"{good}\n{line}\n\nYes.") == f"{good}\n\nYes."
    assert not line_quality.bad_line(good, len(good.split()))


@pytest.mark.parametrize("line", ["A catalog in three languages lies on the table.", "She had to sign up for the army in 1914.",
                                  "The dialog in the play is short."])
def test_sentences_with_words_of_menus_stay(line):
    assert not line_quality.bad_line(line, len(line.split()))


def test_lines_that_documents_share_are_lost(spark):
    """Made-up documents with a common notice, and 40 near copies of one text, whose lines are no boilerplate."""
    rng = random.Random(8)
    sentence = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)) + "."
    notice = "Toute reproduction de ce contenu est interdite."
    copied = [sentence(8) for _ in range(6)]
    texts = ["\n".join([sentence(9), notice, sentence(k % 25)]) for k in range(60)]
    texts += ["\n".join([*copied[:k % 6], sentence(8), *copied[k % 6 + 1:]]) for k in range(40)]
    docs = spark.createDataFrame([(k, t, "fr", "s", 0) for k, t in enumerate(texts)], DOCS)
    assert line_quality.shared_lines(docs) == {line_quality.digest(notice)}
    got = {r["doc_id"]: (r["n_words"], r["lost_words"], r["kept"]) for r in line_quality.line_quality(docs).collect()}
    for k, text in enumerate(texts):
        n = len(text.split())
        lost = 7 * (notice in text)
        assert got[k] == (n, lost, n >= 20 and lost <= n / 2), text


def brute_fingerprint(text):
    words = [w for w in WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 4]) for k in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, near):
    """Smallest key reachable in steps between values that are near."""
    name = {}
    for key in sorted(prints):
        if key not in name:
            todo = [key]
            while todo:
                k = todo.pop()
                if k not in name:
                    name[k] = key
                    todo += [j for j in prints if j not in name and near(prints[k], prints[j])]
    return name


def test_near_duplicates(docs, rows):
    prints = {d: brute_fingerprint(t) for d, t, *_ in rows}
    name = groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {d: (f"{p:016x}", name[d]) for d, p in prints.items()}


@pytest.mark.parametrize("spread,pairs,group", [(3, 200_000, 1_000_000), (12, 7, 1_000_000), (40, 50, 1_000_000), (3, 200_000, 3), (12, 50, 1)])
def test_trie_finds_every_link(spark, monkeypatch, spread, pairs, group):
    """Clusters of values a few bits apart, chains included, also with very little room for node pairs and groups."""
    monkeypatch.setattr(simhash, "PAIRS", pairs)
    rng = random.Random(spread)
    prints = {0, 1, 2**63, 2**64 - 1}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(25):
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, min(spread, 7))))
            prints.add(at)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash.near_links(spark.createDataFrame([(signed(p),) for p in prints], "bits long"), group=group)
    from tickstack.llm.groups import connected
    root = {r["node"]: r["root"] for r in connected(links).collect()}
    name = groups({signed(p): p for p in prints}, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {signed(p): root.get(signed(p), signed(p)) for p in prints} == name


def test_connected_long_chain(spark):
    from tickstack.llm.groups import connected
    links = [(k + 1, k) for k in range(60)] + [(100, 101), (101, 102), (200, 200)]
    got = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 61)} | {101: 100, 102: 100}


def test_every_code_within_a_distance_is_found():
    rng = np.random.default_rng(9)
    centres = rng.integers(0, 2**64, (6, 4), dtype=np.uint64)
    codes = centres[rng.integers(0, 6, 400)]
    for code in codes[50:]:
        for bit in rng.integers(0, 256, rng.choice((0, 2, 9, 60))):
            code[bit // 64] ^= np.uint64(1) << np.uint64(bit % 64)
    index = hamming_search.CodeIndex(codes)
    for code in codes[::20]:
        apart = np.bitwise_count(codes ^ code).sum(axis=1)
        for k in (1, 7, 90, 400):
            kth = lambda at, distances: np.sort(distances)[k - 1] if len(at) >= k else np.inf
            at, distances = index.within(code, kth)
            assert at.tolist() == np.flatnonzero(apart <= np.sort(apart)[k - 1]).tolist()
            assert distances.tolist() == apart[at].tolist()


@pytest.mark.parametrize("block", [hamming_search.BLOCK, 300])
def test_nearest_vectors(spark, block):
    """Vectors of 100 elements whose differences lie in the last ones, a third of them copies of one vector."""
    rng = np.random.default_rng(4)
    vectors = np.concatenate([np.ones((1500, 30)), rng.normal(size=(1500, 70))], axis=1)
    vectors[::3] = vectors[0]
    odd = [(None, [1.0] * 100), (5000, None), (5001, []), (5002, [1.0, None]), (5003, [float("nan"), 2.0]), (5004, [0.0] * 100), (0, [9.0] * 100)]
    frame = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "id long, vector array<double>").repartition(3)
    got = defaultdict(list)
    for r in hamming_search.nearest(frame, frame.where("id % 50 = 0 or id > 5000"), 10, block=block).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["neighbour_id"], r["similarity"]))
    assert [i for i, _ in got.pop(5002)] == [5003] and got.pop(5003) == [(5002, 0.0)]
    assert got.pop(5004) == [(i, 0.0) for i in range(10)] and 5001 not in got
    assert got.pop(5000, None) is None
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(got) == list(range(0, 1500, 50))
    hits = 0
    for q, found in got.items():
        cosines = unit @ unit[q]
        cosines[q] = -2
        best = sorted(range(1500), key=lambda i: (-round(cosines[i], 6), i))[:10]
        assert len(found) == 10 and all(abs(cosines[i] - s) < 1e-5 for i, s in found)
        if q % 3 == 0:
            assert [i for i, _ in found] == best
        hits += len({i for i, _ in found} & set(best))
    assert hits >= 0.9 * 10 * len(got)


def test_languages_told_apart(spark):
    """Held-out accuracy on invented languages that share letters but not syllables."""
    rng = random.Random(2)
    syllables = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["ak", "or", "im", "ut"], "cc": ["kor", "mit", "ura"]}
    text = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(2, 4))) for _ in range(n))
    rows = [(k, text(lang, rng.randint(5, 80)), lang, "s", 0) for k, lang in enumerate(list(syllables) * 60)]
    rows += [(900, "12 34 --", "aa", "s", 0), (901, None, "aa", "s", 0), (902, "жжж", None, "s", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit(language.labelled_sample(docs, F.col("doc_id") % 4 != 2))
    got = {r["doc_id"]: r for r in language.predict(docs, model).collect()}
    assert sum(got[k]["lang_pred"] == lang for k, _, lang, *_ in rows[:180]) >= 178
    assert [(got[k]["lang_pred"], got[k]["score"]) for k in (900, 901)] == [("und", 0.0)] * 2
    assert got[902]["lang_pred"] in syllables and all(0 <= r["score"] <= 1 for r in got.values())


def test_scripts_of_many_letters_are_told_apart(spark):
    """Two scripts of 3000 letters each that share none, among labels in Latin letters, with one long labelled row."""
    rng = random.Random(6)
    letters = {"xx": range(0x4E00, 0x4E00 + 3000), "yy": range(0xAC00, 0xAC00 + 3000), "zz": range(97, 123), "zy": range(97, 110)}
    text = lambda lang, n: "".join(chr(rng.choice(letters[lang])) for _ in range(n))
    rows = [(k, text(lang, rng.randint(20, 900)), lang, "s", 0) for k, lang in enumerate(list(letters) * 30)]
    rows += [(500, text("xx", 200_000), "xx", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    samples = language.labelled_sample(docs, F.col("doc_id") % 4 != 9)
    assert all(len(sample) < 30_000 for sample in samples.values())
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, language.fit(samples)).collect()}
    assert all(got[k] == lang for k, _, lang, *_ in rows if lang in ("xx", "yy"))


def test_samples_stay_bounded_with_many_languages(spark):
    rows = [(k, f"text {k}", f"l{k % 50}", "s", 0) for k in range(500)] + [(900 + k, "rare", f"stray {k}", "s", 0) for k in range(30)]
    samples = language.labelled_sample(spark.createDataFrame(rows, DOCS), F.lit(True), total=100)
    assert len(samples) == 80 and all(sample.count("text") == 1 for lang, sample in samples.items() if lang[0] == "l")
    assert set(language.labelled_sample(spark.createDataFrame(rows, DOCS), F.lit(True), total=50)) == {f"l{k}" for k in range(50)}


def test_phrases_are_longest_matches():
    rng = random.Random(4)
    sample = "".join(rng.choice("abc ") for _ in range(300))
    model = language.fit({"x": sample})
    codes = language.letter_codes(model.letters)
    known = "".join(map(chr, language.spell(sample, codes)))
    for n in (1, 20, language.LANE, language.LANE * 2 + 5):
        spelled = language.spell("".join(rng.choice("abcd ") for _ in range(n)), codes)
        text, needed = "".join(map(chr, spelled)), 0
        for lane in (text[k : k + language.LANE] for k in range(0, len(text), language.LANE)):
            while lane:
                size = max((k for k in range(1, len(lane) + 1) if lane[:k] in known), default=1)
                lane, needed = lane[size:], needed + (1 if lane[0] in known else 2)
        assert language.phrases(model, [spelled])[0, 0] == needed


def test_secrets_match_plain_patterns():
    """Credentials here are random strings made up for the test."""
    rules = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
             "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    long_enough = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    parts = ["token", "TOKEN", " ", "=", ":", '"', "'", "api_key", "apikey", "secret", "abc", "password", "deadbeef" * 3, "AKIA",
             "ABCD1234EFGH5678", "é", "ſ", "\n", "x", "token=", "secret: ", "passwd"]
    rng = random.Random(1)
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        want = [(kind, m.start(), m.end()) for kind, rule in rules.items() for m in rule.finditer(text) if long_enough[kind](m)]
        got = [s for s in secret_scan.scanner().spans(text) if s[0] in secret_scan.BASE]
        assert got == sorted(want, key=lambda s: (s[1], secret_scan.BASE.index(s[0]))), text


def test_further_secrets_and_redaction(spark):
    """Credentials here are made up for the test."""
    key = "ghp_" + "a1B2" * 9
    text = f"é use {key} or token = 'abcdef123456' now"
    assert [s[0] for s in secret_scan.scanner().spans(text)] == ["code_host", "assign"]
    docs = spark.createDataFrame([(text,), (None,), ("clean",)], "text string")
    got = [r[0] for r in docs.select(secret_scan.redacted(F.col("text"))).collect()]
    assert got == ["é use [secret] or [secret]' now", None, "clean"]


def test_repeated_passages_in_scripts_without_blanks(spark):
    rng = random.Random(7)
    for first, last, end in (("一", "龥", "。"), ("ก", "ฮ", "\n")):
        sentence = lambda: "".join(chr(rng.randint(ord(first), ord(last))) for _ in range(20)) + end
        shared, short = "".join(sentence() for _ in range(4)), sentence()
        texts = {k: sentence() + (shared if k in (1, 3) else short) + sentence() for k in range(6)}
        found = repeats.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
        assert [(r["doc_id"], texts[r["doc_id"]][r["start"] : r["end"]].strip(), r["first_doc_id"]) for r in found] == [(3, shared.strip(), 1)]


def test_private_keys_go_as_a_whole():
    """Keys here are random characters made up for the test."""
    rng = random.Random(4)
    run = lambda n: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(n))
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF0123456789ABCDEF\n\n"
    for kind in ("", "RSA ", "ENCRYPTED ", "OPENSSH "):
        first, last = f"-----BEGIN {kind}PRIVATE KEY-----", f"-----END {kind}PRIVATE KEY-----"
        for width, lines, tail in ((64, 12, 22), (70, 3, 6), (64, 2, 62), (8, 3, 2)):
            body = "\n".join([*(run(width) for _ in range(lines)), run(tail) + "=="])
            for head in ("", fields):
                key = f"{first}\n{head}{body}\n{last}"
                forms = [key, key.replace("\n", "\r\n"), key.replace("\n", "\\n"), key.replace("\n", "\\r\\n"), key.replace("\n", " "),
                         key.replace("\n", "\n    "), key.replace("\n", "\n> "), key.replace("\n", '\\n" +\n  "')]
                if width > 8:
                    forms += [form.partition("-----END")[0].rstrip("\\nr\r\n >+\"") for form in forms]
                for form in forms:
                    assert secret_scan.without_secrets(f"é before {form}\nIt is followed by prose.") == "é before [secret]\nIt is followed by prose.", form
    # Lines that are only spoken of take no prose with them, and two keys are two secrets.
    prose = "is the first line of such a file, and this sentence goes on until we come to"
    assert secret_scan.without_secrets(f"{first} {prose} {last}.") == f"[secret] {prose} {last}."
    assert secret_scan.without_secrets(f"{key}\n{key}") == "[secret]\n[secret]"


def test_personal_data_patterns_and_model(spark):
    """Addresses and numbers here are made up for the test."""
    score = personal_data.scorer(personal_data.trained())
    kinds = lambda text: [(k, text[a:b]) for k, a, b in personal_data.personal_spans(text, score)[1]]
    assert kinds("mail jo.do@a1.example.com or +1 (555) 010-7788 now") == [("email", "jo.do@a1.example.com"), ("phone", "+1 (555) 010-7788")]
    # What the patterns miss: a country code left out, a number that runs into the next one.
    assert kinds("call (555) 010-7788 now") == [("phone", "(555) 010-7788")]
    assert kinds("re +1 (826) 555-4081 190.137.223.204 du") == [("ip", "190.137.223.204"), ("phone", "+1 (826) 555-4081")]
    assert kinds("Version 2.0. In 1998, at 12:30:05 on 2024-01-05 it was 3.1415 or 04dbebab91ab85687d33eeaaf9ac699e1188f962.") == []
    card = "4111 1111 1111 1111"
    row = spark.createDataFrame([(1, f"é {card} x"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(row).collect()}
    assert (got[1]["n_card"], got[1]["spans"]) == (1, "card:2:21") and got[1]["base_sha256"] == hashlib.sha256(b"card:2:21").hexdigest()
    assert got[2]["spans"] == ""


def test_addresses_match_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(1)
    for _ in range(20000):
        text = "".join(rng.choice(("a", "@", ".", "1", "@b.c", "_", "%", " ", "-", "é", "1.2")) for _ in range(rng.randint(0, 14)))
        assert list(personal_data.addresses(text)) == [m.span() for m in plain.finditer(text)], text


@pytest.mark.parametrize("text", ["x" * 1_000_000 + "@", "1" * 1_000_000, "+1 " + "(" * 1_000_000, "call +1 (555) 010-7788 " * 20_000, "é token=abcdefgh " * 20_000])
def test_very_long_texts_take_one_pass(text):
    """Numbers and credentials here are made up for the test."""
    score = personal_data.scorer(personal_data.trained())
    assert len(personal_data.personal_spans(text, score)[1]) == text.count("010-7788")
    assert len(secret_scan.scanner().spans(text)) == text.count("token") + (text[0] == "1")


def test_repeated_passages(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(7))
    sentence = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    shared, short = " ".join(sentence(12) for _ in range(5)), sentence(9)
    rows = [(k, f"{short} {sentence(10)} {shared if k in (3, 5, 8) else sentence(20)} {sentence(8)}\n{sentence(6)}") for k in range(10)]
    rows += [(20, rows[5][1].replace(shared, shared.upper())), (30, None), (31, ""), (32, shared + "\n" + shared), (None, shared), (None, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = repeats.repeated_passages(docs)
    texts = dict(rows)
    spans = defaultdict(list)
    for r in found.collect():
        spans[r["doc_id"]].append(texts[r["doc_id"]][r["start"] : r["end"]].lower())
        assert r["first_doc_id"] in (0, 3, 5)
    assert set(spans) == {5, 8, 20, 32}  # 3 holds it first; the short sentence stays everywhere
    assert spans[5] == spans[8] == [shared.lower()] and shared.lower() in spans[20][0]
    clean = {r["doc_id"]: r["text"] for r in repeats.without_passages(docs, found).collect()}
    assert clean[8] == texts[8].replace(shared, "") and clean[3] == texts[3] and clean[30] is None and clean[32].strip() == ""


@pytest.mark.parametrize("text", [" " * 1_200_000, "a" + "\n" * 1_200_000 + "b"])
def test_runs_of_blanks_have_the_tokens_of_the_library(text):
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    assert list(packing.encoder(TOKENIZERS)(text)) == library.encode(text, add_special_tokens=False).ids


def test_number_parts_of_any_length_are_judged():
    """Addresses and phone numbers here are made up for the test."""
    assert personal_data.pattern_spans("build 1.2.3." + "0" * 5000) == [("ip", 6, 5012)]
    assert personal_data.pattern_spans("build 1.2.3." + "9" * 5000) == []
    score = personal_data.scorer(personal_data.trained())
    for text in ("tel. 0171 234 56 78", "appelez le 06 12 34 56 78 demain"):
        assert [s[0] for s in personal_data.personal_spans(text, score)[1]] == ["phone"]
