"""Language, quality, decontamination, secrets and tokens on small made-up texts."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import drop_contaminated, keep_identified_languages
from starmart.llm.byte_bpe import SPLIT, checked_ids, decoded_bytes, load_codec, load_ranks, round_trip, token_ids, token_starts
from starmart.llm.decontamination import build_index, contaminated_words, phrase_matches, proximity_matches
from starmart.llm.language import language_of, learn_profiles
from starmart.llm.quality import FEATURES, fit, text_statistics
from starmart.llm.secrets import masked, secret_spans

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    syllables = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["sch", "ung", "ein", "keit"], "zz": ["жа", "ми", "ло", "ку"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(12))

    train = spark.createDataFrame([(text(l), l) for l in syllables for _ in range(20)] + [(text("xx"), None), (None, "xx")],
                                  "text string, lang string")
    profiles = learn_profiles(train)
    assert profiles.names == ("xx", "yy", "zz")
    tests = [(text(l), l) for l in syllables for _ in range(10)] + [(t, "und") for t in (None, "", "123 !?", "🎉")]
    found = spark.createDataFrame(tests, "text string, lang string").select(
        "lang", language_of(F.col("text"), profiles).alias("f")).collect()
    assert all(r.f.lang == r.lang for r in found)
    assert all(0 <= r.f.score <= 1 and (r.f.score == 0) == (r.lang == "und") for r in found)
    nothing = learn_profiles(train.limit(0))
    assert train.select(language_of(F.col("text"), nothing).alias("f")).first().f.lang == "und"


def test_unlabelled_documents_stay_and_get_a_language(spark):
    rows = [(1, "kalo mitu kalo", "xx"), (2, "жами локу жами", "zz"), (3, "mitu kalo", None), (4, "12 !?", "xx"), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = keep_identified_languages(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in found} == {1: "xx", 2: "zz", 3: "xx"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    found = keep_identified_languages(spark, unlabelled, "").collect()
    assert {r.doc_id: r.lang for r in found} == {1: None, 2: None, 3: None}


def test_the_text_decides_on_the_language_and_on_staying(spark):
    rows = [(i, "kalo mitu kalo sena", "xx") for i in range(9)] + [(i, "жами локу жами", "zz") for i in range(10, 19)]
    rows += [(20, "kalo mitu sena", "zz"), (21, "bbbb bbbb bbbb bbbb", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in keep_identified_languages(spark, docs, "").collect()}
    assert found == {i: "xx" if i < 10 or i == 20 else "zz" for i in [*range(9), *range(10, 19), 20]}


def test_languages_are_computed_once_per_text(spark, capsys):
    docs = spark.createDataFrame([(1, "the cat sat", "en"), (2, "o gato sentou", "pt")], "doc_id long, text string, lang string")
    keep_identified_languages(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_statistics_cover_odd_texts(spark):
    rows = [(None,), ("",), ("One one one. Two!",), ("é" * 5000,)]
    found = [r[0] for r in spark.createDataFrame(rows, "text string").select(text_statistics(F.col("text"))).collect()]
    assert all(len(f) == len(FEATURES) and np.isfinite(f).all() for f in found)
    assert found[0] == found[1]
    assert found[2][FEATURES.index("distinct_words")] == pytest.approx(.75)


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, len(FEATURES))).astype(np.float32)
    labels = ((rows[:, 0] > .5) ^ (rows[:, 3] > .3)).astype(float)
    forest = fit(rows[:3000], labels[:3000])
    assert ((forest.predict(rows[3000:]) > .5) == labels[3000:]).mean() > .95
    assert fit(rows[:10], np.ones(10)).predict(rows).min() > .5
    assert fit(rows[:0], labels[:0]).predict(rows[:2]).tolist() == [.5, .5]


def _windows(text, size=10):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(
        c.lower() if c.isascii() else c for c in text or ""))
    return words, [words[i:i + size] for i in range(max(1, len(words) - size + 1))] if words else []


def test_contamination_equals_a_plain_scan(spark, documents):
    rng = random.Random(3)
    vocabulary = ["the", "of"] * 20 + [f"t{i}" for i in range(60)] + ["Éa", "éa"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 10, 14])))) for i in range(12)]
    items += [(20, items[0][1]), (21, None), (22, "..."), (23, "the " * 12), (24, "Solo")]
    texts = [None, "", "?!", "x solo. SOLO", "the " * 40, "The Of " * 3000]
    for _ in range(40):
        parts = [" ".join(rng.choices(vocabulary, k=9)) for _ in range(3)]
        parts.insert(1, rng.choice(items)[1] or "")
        texts.append(rng.choice([" ", ", "]).join(parts).upper() if rng.random() < .3 else "-".join(parts))
    rows = list(enumerate(texts))
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    found = {r.doc_id: r for r in contaminated_words(documents(rows), benchmark).collect()}
    for number, text in rows:
        words, _ = _windows(text)
        hit, seen = set(), set()
        for item, passage in items:
            for window in _windows(passage)[1]:
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        seen.add(str(item))
        assert (found[number].n_words, found[number].n_hit, found[number].item_ids) == (
            len(words), len(hit), sorted(seen)), text
    assert contaminated_words(documents(rows), benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contaminated_words(documents([]), benchmark).count() == 0


def test_contamination_with_repeated_and_missing_ids(spark, documents, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    rows = [(1, "x " + passage), (1, "x " + passage), (1, "clean"), (None, passage), (None, "clean too"), (2, None)]
    benchmark = spark.createDataFrame([(7, passage)], "item_id long, text string")
    found = contaminated_words(documents(rows), benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in found) == [
        (0, 2, 0), (0, 10, 10), (1, 1, 0), (1, 11, 10), (1, 11, 10), (2, 0, 0)]
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    left = drop_contaminated(spark, documents(rows), str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in left} == {(1, "clean"), (None, "clean too"), (2, None)}


def test_phrases_and_proximity(spark, documents):
    docs = documents([(1, "a b c a b d"), (2, "b a x x c"), (3, "c b a")])
    phrases = spark.createDataFrame([("ab", ["a", "b"]), ("abc", ["a", "b", "c"])], "phrase_id string, words array<string>")
    index = build_index(docs)
    exact = {tuple(r) for r in phrase_matches(index, phrases).collect()}
    assert exact == {(1, "ab", 0), (1, "ab", 3), (1, "abc", 0)}
    near = {tuple(r) for r in proximity_matches(index, phrases, within=3).collect()}
    assert near == {(1, "ab", 0), (2, "ab", 0), (3, "ab", 1), (1, "abc", 0), (3, "abc", 0)}


# All credentials below are made up for the tests.
PIECES = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", " ", "  ", "=", ":", '"', "'", "abc", "deadbeef",
          "0123456789", "AKIA", "AKIA0123456789AB", "ABCDEF", "é", "🎉", "-", "a" * 33, "f0" * 17, "\n", "passw", "tok", "."]


def _plain_spans(text):
    rules = (("assign", r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 8),
             ("access", "AKIA[A-Z0-9]+", 0, 0, 16), ("hex", "[0-9a-f]+", 0, 0, 32))
    found = [(m.start(), n, kind, m.end()) for n, (kind, pattern, flags, group, least) in enumerate(rules)
             for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_equal_plain_patterns(documents):
    rng = random.Random(2)
    rows = list(enumerate([None, ""] + ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(3000)]))
    found = documents(rows).select("text", secret_spans(F.col("text")).alias("spans"))
    found = found.withColumn("clean", masked(F.col("text"), F.col("spans"))).collect()
    assert sum(bool(r.spans) for r in found) > 1000
    for row in found:
        assert [tuple(s) for s in row.spans] == _plain_spans(row.text)
        assert not row.spans or "[SECRET]" in row.clean
        assert row.spans or row.clean == row.text


def test_private_keys_are_masked(documents):
    row = documents([(1, "ü -----BEGIN RSA PRIVATE KEY----- x")]).select(
        "text", secret_spans(F.col("text")).alias("s")).select(masked(F.col("text"), F.col("s"))).first()
    assert row[0] == "ü [SECRET] x"


def test_no_part_of_a_private_key_remains(documents):
    # The keys are made up: random base64 between the usual lines.
    rng = random.Random(6)
    lines = ["".join(rng.choices("ABCxyz019+/", k=64)) for _ in range(12)] + ["Qx9+ab=="]
    body = "\n".join(lines)
    pem = "-----BEGIN {0}PRIVATE KEY{1}-----\n{2}{3}\n-----END {0}PRIVATE KEY{1}-----"
    keys = [pem.format("RSA ", "", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n", body),
            pem.format("PGP ", " BLOCK", "Comment: Schlüssel\n\n", body + "\n=aB3d"),
            pem.format("", "", "", body).replace("\n", "\\n"), pem.format("", "", "", body).replace("\n", "\r\n  ")]
    rows = [(n, f"é before {key} between {key} after") for n, key in enumerate(keys)]
    cut = "é before -----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: 1\n\n" + body[:400]
    found = documents([*rows, (9, cut)]).select("doc_id", "text", secret_spans(F.col("text")).alias("s")).select(
        "doc_id", masked(F.col("text"), F.col("s")).alias("clean")).collect()
    assert {r.doc_id: r.clean for r in found} == {
        **{n: "é before [SECRET] between [SECRET] after" for n, _ in rows}, 9: "é before [SECRET]"}


def test_tokens_match_tiktoken_and_decode_exactly(documents):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=load_ranks(RANKS), special_tokens={})
    rng = random.Random(4)
    letters = list("abcdetha   \n\t'sSé0123日本🎉🏽‍ß<|>-=_.,") + ["<|endoftext|>", "\x00", "　"]
    rows = list(enumerate([None, "", "a" * 20_000] + ["".join(rng.choices(letters, k=30)) for _ in range(500)]))
    codec = load_codec(RANKS)
    found = documents(rows).select("text", token_ids(F.col("text"), codec).alias("ids"),
                                   token_starts(F.col("text"), codec).alias("starts"), round_trip(F.col("text"), codec).alias("r"))
    found = found.withColumn("back", decoded_bytes(F.col("ids"), codec)).withColumn(
        "checked", checked_ids(F.col("text"), codec)).collect()
    assert all(row.checked.token_ids == row.ids and row.checked.decodes_exactly for row in found)
    for row in found:
        text = row.text or ""
        assert row.ids == plain.encode_ordinary(text) and bytes(row.back) == text.encode()
        assert row.r.n_tokens == len(row.ids) == len(row.starts)
        assert row.starts == sorted(row.starts)
