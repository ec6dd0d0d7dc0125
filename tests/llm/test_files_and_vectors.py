"""Training shards, vector search, page text and web archives."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import load_codec, load_ranks
from starmart.llm.page_text import page_texts
from starmart.llm import meetings, top_products as top_products_module
from starmart.llm.top_products import top_products
from starmart.llm.training_shards import permuted, read_sequences, write_shards
from starmart.llm.web_archive import archive_pages, merge_runs, url_key
from starmart.session import new_run_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one(total):
    out = permuted(np.arange(total), total, key=7)
    assert sorted(out.tolist()) == list(range(total))
    assert total < 1000 or (out != permuted(np.arange(total), total, key=8)).any()


def test_shards_hold_every_text_once(spark, documents):
    rng = random.Random(1)
    texts = {i: " ".join(rng.choices(["ab", "cd", "é"], k=rng.choice([1, 9, 70]))) for i in range(60)}
    folder = new_run_dir(spark, "shards")
    rows = documents([*texts.items(), (90, None), (91, "")]).repartition(3)
    placed = write_shards(rows, folder, load_ranks(RANKS), length=16, stride=10).collect()
    assert sorted(r.slot for r in placed) == list(range(len(placed)))
    sequences = list(read_sequences(folder, 0, len(placed), 16, 10))
    later = list(read_sequences(folder, 7, 8, 16, 10))
    assert all((a == b).all() for a, b in zip(sequences[7:15], later)) and len(later) == 8
    ids: dict[int, list] = {}
    for row in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        assert row.shard == row.slot // 10
        ids.setdefault(row.doc_id, []).extend(sequences[row.slot][:row.n_tokens].tolist())
    codec = load_codec(RANKS)
    assert {i: codec.decode(t[:-1]).decode() for i, t in ids.items()} == texts
    assert write_shards(documents([]), new_run_dir(spark, "shards"), load_ranks(RANKS)).count() == 0


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(300, 24)) * rng.exponential(size=(300, 1))
    values[50:60] = values[40]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)]
    rows += [(400, None, 1), (401, [], 1), (402, [float("nan")] * 24, 1), (403, [None] * 24, 1), (404, [1.0] * 3, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(frame, F.col("vec_id") % 20 == 0, k=7).collect()}
    whole = np.floor(values * 64).astype(int)
    expected = {}
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:7]
        expected |= {(query, n): (i, scores[i]) for n, i in enumerate(order, 1)}
    assert found == expected
    few = top_products(frame.where("vec_id < 3"), F.col("vec_id") == 0, k=7)
    assert [r["rank"] for r in few.orderBy("rank").collect()] == [1, 2]
    assert top_products(frame.limit(0), F.lit(True)).count() == 0


def test_top_products_over_many_small_cells(spark, monkeypatch):
    for name, size in (("QUERIES_PER_BLOCK", 2), ("CANDIDATES_PER_BLOCK", 10)):
        monkeypatch.setattr(top_products_module, name, size)
    monkeypatch.setattr(meetings, "COMPONENTS_PER_SIDE", 1000)
    test_top_products_equal_brute_force(spark)


def test_equal_vectors_are_all_partners(spark):
    # The squared length is 3602, and sqrt(3602) * sqrt(3602) rounds below it.
    frame = spark.createDataFrame([(i, [60 / 64, 1 / 64, 1 / 64]) for i in range(30)], "vec_id long, embedding array<double>")
    found = top_products(frame, F.lit(True)).collect()
    assert len(found) == 30 * 20 and {r.score for r in found} == {3602}


PAGE = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; more</h1><p><b>First<br>line<p>Second&nbsp; part<form><input>Send</form></p>
<div class="comments"><p>Nice</p></div></article><footer>&copy; Site</footer></body>"""


def test_article_text_without_its_surroundings(spark):
    plain = "<div>Shared line</div><div><p>Own {}</p><img><p>Ünique &lt;{}&gt;</p></div>"
    rows = [(n, f"https://a.example/{n}", plain.format(n, n), 0) for n in range(6)]
    rows += [(10, "https://b.example/x", "<div>Shared line</div>", 0), (11, None, None, 0), (12, "??", "", 0),
             (13, "https://a.example/y", PAGE, 0), (14, "https://a.example/z", "loose &amp text <", 0)]
    rows += [(20 + n, "https://c.example/x", "<article><p>Same</p></article>", 0) for n in range(7)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(
        rows, "page_id long, url string, html string, host int")).collect()}
    assert all(found[n] == f"Own {n}\n\nÜnique <{n}>" for n in range(6))
    assert found[10] == "Shared line" and found[11] == found[12] == ""
    assert found[13] == "Head & more\n\nFirst line\n\nSecond part"
    assert found[14].startswith("loose & text")
    assert all(found[20 + n] == "Same" for n in range(7))


def _texts(spark, pages):
    rows = [(n, f"https://{host}.example/{n}", html) for n, (host, html) in enumerate(pages)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_repeated_articles_keep_their_text_inside_a_body(spark):
    page = "<html><body><div><p>Top</p><article><p>Same</p></article></div></body></html>"
    assert _texts(spark, [("a", page)] * 7) == ["Same"] * 7


def test_class_words_do_not_silence_what_holds_the_article(spark):
    pages = ['<body class="has-sidebar"><p>Text</p><div class="sidebar">Side</div></body>',
             '<body><article class="post no-comments"><p>Text</p><div id="comments">Nice</div></article></body>',
             '<div class="with-menu"><p>Top</p><main id="menu-page"><p>Text</p></main></div><div class="menu">Side</div>']
    assert _texts(spark, [("a", page) for page in pages]) == ["Text"] * 3


def test_recurrence_decides_inside_articles(spark):
    own = ('<section id="related-work"><p>Work {0}</p></section><p class="share-price">Price {0}</p>'
           '<h2 id="social-policy">Policy {0}</h2><div class="notice-period">Period {0}</div>')
    page = "<body><article><h1>Head {0}</h1>" + own + "<div class=x><p>Read our terms</p></div><p>Often {1}</p></article></body>"
    pages = [page.format(n, n % 3) for n in range(12)]
    kept = [[f"{word} {n}" for word in ("Head", "Work", "Price", "Policy", "Period")] for n in range(12)]
    assert _texts(spark, [("a", p) for p in pages]) == ["\n\n".join([*own, f"Often {n % 3}"]) for n, own in enumerate(kept)]
    rows = spark.createDataFrame([(n, "https://a.example/", p) for n, p in enumerate(pages)], "page_id long, url string, html string")
    assert all("Read our terms" in r.text for r in page_texts(rows, recurring_pages=13).collect())
    assert _texts(spark, [("a", pages[0])] * 12) == ["\n\n".join([*kept[0], "Read our terms", "Often 0"])] * 12


def test_text_on_few_pages_of_a_host_is_no_template(spark):
    pages = [f"<div>Site line</div><p>Own {n}</p>" + "<p>Quoted</p>" * (n < 6) for n in range(80)]
    copies = ["<div>Site line</div><p>Copied</p>"] * 9
    found = _texts(spark, [("a", page) for page in pages + copies] + [("b", "<p>Copied</p>")] * 9)
    assert found == [f"Own {n}" + "\n\nQuoted" * (n < 6) for n in range(80)] + ["Copied"] * 18


def test_archives_read_back_in_global_order(spark):
    long = "<p>é</p>" * 200
    pages = {1: long, 2: long, 3: long, 4: "short", 5: "short", 6: None, 7: "", 8: long + "\r\n\r\nWARC/1.1\r\n"}
    rows = [(i, f"http://www.h{i % 3}.example/{i}", h, "x") for i, h in pages.items()]
    rows.append((9, None, "x" * 300_000, "x"))
    pages[9] = "x" * 300_000
    found = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string, offset string").repartition(4))
    listed = found.collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in listed]
    assert keys == sorted(keys) and len(keys) == len(pages)
    for row in listed:
        payload = (pages[row.page_id] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if row.page_id in (1, 2) else ("response", None))
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_loser_tree_merges_any_runs():
    rng = random.Random(0)
    for count in range(9):
        runs = [sorted(rng.choices(range(30), k=rng.choice([0, 1, 7]))) for _ in range(count)]
        assert list(merge_runs(runs, key=lambda x: x)) == sorted(x for run in runs for x in run)


def test_url_keys():
    assert url_key("https://www.A.example.org:80/x/?b#c") == "org,example,a)/x?b"
    assert url_key(None) == ")/" and url_key("http://[bad") == "http://[bad"
