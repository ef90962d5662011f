"""Corpus operators against brute-force versions, on rows made up for the test."""

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketry.llm import (
    exact_dedup,
    html_extraction,
    line_dedup,
    linear,
    mixing,
    packing,
    quality,
    simhash_dedup,
    toxicity,
    url_rules,
    vector_dedup,
)
from basketry.llm.graph import connected_components, unite

DOCS = "doc_id long, text string, lang string, source string, component string"


@pytest.fixture(scope="module")
def texts():
    """Long and short texts, copies, near copies, blanks and nulls."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=n)) for n in (1, 2, 3, 40, 400, 9000)]
    near = [t.replace("w1 ", "w2 ", 1) for t in base[3:]]
    return [*base, *near, *[b.upper() for b in base], base[4], "", " \n ", None, None, "a\nb\n\na", "Ünï ☃\x00 x"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"src{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_components(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(3, 3), (5, 4), (4, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, 4: 4, 5: 4}


def test_trie_join_equals_all_pairs():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 2**63, 800).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 800)).astype(np.uint64)
    keys = np.unique(np.concatenate([keys, keys ^ flips[0], keys ^ flips[0] ^ flips[1] ^ flips[2]]))
    found = {tuple(sorted(p)) for a, b in simhash_dedup.Trie(keys).near_pairs(0, 0, 0, 0, 3) for p in zip(a.tolist(), b.tolist())}
    i, j = np.nonzero(np.bitwise_count(keys[:, None] ^ keys) <= 3)
    assert found == {(a, b) for a, b in zip(i.tolist(), j.tolist()) if a < b}


def test_near_duplicates(docs, texts):
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    prints = np.array([simhash_dedup.fingerprint(t, 3) for t in texts]).view(np.uint64)
    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    root = unite(np.arange(len(texts)), i, j)
    assert [got[i].component_id for i in range(len(texts))] == root.tolist()
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints.tolist()]


@pytest.mark.parametrize("name_bits", [2, 64])
def test_exact_duplicates(docs, texts, name_bits):
    got = exact_dedup.exact_duplicates(docs, name_bits=name_bits).toPandas().set_index("doc_id").sort_index()
    same = pd.Series([(t or "").lower() if (t or "").isascii() else t for t in texts])
    ids = pd.Series(range(len(texts)))
    assert got.keep_id.tolist() == ids.groupby(same).transform("max").tolist()
    assert got.group_size.tolist() == ids.groupby(same).transform("count").tolist()


def test_packing(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = packing.pack_documents(docs, path, 256).toPandas()
    tokenizer = tokenizers.Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = got[got.doc_id == i].sort_values("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length.iloc[1:] == 256).all()
        for p in pieces.itertuples():
            assert packing.zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    ordered = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (ordered.length.cumsum() - got.length == got.offset).all()
    assert ordered.length.sum().max() <= 256


def test_plan_uses_every_piece_and_fills_gaps():
    pieces = {60: 3, 40: 1, 25: 2, 15: 1, 10: 3, 99: 2}
    plan = packing.plan_sequences(pieces, 100)
    used = {n: sum(times * lengths.count(n) for lengths, times in plan) for n in pieces}
    assert used == pieces and all(sum(lengths) <= 100 for lengths, _ in plan)
    assert sum(times for lengths, times in plan if sum(lengths) == 100) >= 2


def test_page_text():
    page = (
        "<html><head><title>t</title></head><body><header>Site</header><nav><a>Menu</a></nav>"
        "<div class='cookie-notice'>Cookies</div><article><header><h1>Head &amp; line</h1></header><p><b>One<br>two"
        "<p>Thr<i>ee</i> </p><form>Send</form><div id=comments><p>First!</p></div></article><aside>More</aside>"
        "<script>var a='</p>'</script><footer>(c)"
    )
    assert html_extraction.main_text(page) == "Head & line\nOne two\nThree"
    assert html_extraction.main_text(None) == html_extraction.main_text("") == ""


def test_text_that_all_pages_of_a_host_share_is_template(spark):
    html = "<body><div class=x>Always here</div><div class=y><p>Story {0}</p><p>and {0} more</p></div></body>"
    rows = [(i, f"http://a.org/{i}", html.format(i)) for i in range(12)] + [(12, None, None), (13, "x", "plain")]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3\nand 3 more" and got[12] == "" and got[13] == "plain"


def extracted(spark, htmls):
    rows = [(i, f"http://a.org/{i}", html) for i, html in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in html_extraction.extract_text(pages).orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><h1>Top</h1><article class=post-{0}><p>Story {0}</p><p>Told {0} times</p></article></body>"
    got = extracted(spark, [page.format(1)] * 15 + [page.format(i) for i in range(2, 30)])
    assert got == ["Story 1\nTold 1 times"] * 15 + [f"Story {i}\nTold {i} times" for i in range(2, 30)]


def test_deep_text_is_kept(spark):
    page = "<body><h1>Head {0}</h1>" + "<div>" * 1500 + "Story {0}" + "</div>" * 1500
    assert extracted(spark, map(page.format, range(12))) == [f"Head {i}\nStory {i}" for i in range(12)]


def test_template_text_among_like_siblings_is_removed(spark):
    page = "<article><p>Story {0}</p><p>Read our <b>terms</b></p><p>It is <i>not</i> {0}</p><table><tr><td>0<td>{0}</table></article>"
    assert extracted(spark, map(page.format, range(12))) == [f"Story {i}\nIt is not {i}\n0\n{i}" for i in range(12)]


def test_similar_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16))
    near = base[:80] + 0.15 * rng.normal(size=(80, 16))
    vectors = [*np.vstack([base, near, near[:5]]).tolist(), None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = vector_dedup.similar_vectors(table, list_size=32).toPandas().sort_values("vec_id")
    usable = np.array(vectors[:385])
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    links = (usable @ usable.T >= 0.9).sum(1) - 1
    assert got.n_links.iloc[:385].sum() >= 0.95 * links.sum() and (got.n_links.iloc[:385] <= links).all()
    assert got.n_links.iloc[385:].sum() == 0 and got.kept.iloc[385:].all()


def test_url_rules(spark):
    rows = [(i, f"http://{'bad' if i % 2 else 'good'}.org/p/{i}") for i in range(100)]
    rows += [(100, "HTTP://X.Example.COM/en/a?b"), (101, "http://www.example.com/en/"), (102, None), (103, "no address"), (104, "http://a.net/es/1")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    examples = pages.where("page_id < 100").selectExpr("url", "url LIKE '%bad%' AS unwanted")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, examples, url_rules.SITE_RULES).collect()}
    assert got[1] == ("bad.org", None, "block") and got[2] == ("good.org", None, "allow")
    assert got[100] == ("x.example.com", "example.com/en/", "block")
    assert got[101][1:] == ("www.example.com/en/", "allow") and got[104][1:] == ("net/es/", "block")
    assert got[102] == got[103] == ("", None, "allow")


def test_mixture_hands_shortages_to_siblings_first():
    mixture = mixing.Mixture(weights={"domain": {"a": 1, "b": 1}}, max_epochs=1)
    tokens = {("a", "en", "x"): 10, ("a", "en", "y"): 100, ("b", "en", "z"): 100}
    assert mixing.leaf_budgets(tokens, mixture, 100) == {("a", "en", "x"): 10, ("a", "en", "y"): 40, ("b", "en", "z"): 50}


def test_mix_keeps_to_the_budget(docs):
    got = mixing.mix(docs, mixing.Mixture(share=0.5, max_epochs=2)).toPandas()
    count = lambda t: len((t or "").split())
    total = sum(map(count, docs.toPandas().text))
    assert got.text.map(count).sum() <= 0.5 * total and set(got.epoch) <= {0, 1}


def test_mix_leaves_other_columns_alone(docs):
    names = ["leaf", "epochs", "last", "epoch", "id", "row", "tokens"]
    clashing = docs.select("*", *[F.lit(f"own {n}").alias(n) for n in names])
    plain = mixing.mix(docs, mixing.PRODUCTION).select("doc_id", "epoch").collect()
    got = mixing.mix(clashing, mixing.PRODUCTION)
    assert sorted(got.columns) == sorted(clashing.columns)
    assert sorted(got.select("doc_id", "epoch").collect()) == sorted(plain)
    assert {tuple(r) for r in got.select([n for n in names if n != "epoch"]).collect()} == {
        tuple(f"own {n}" for n in names if n != "epoch")
    }


def test_nothing_is_toxic_without_labels(docs):
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").limit(0)
    chain, names = toxicity.document_chain(docs, labels)
    judged = toxicity.with_categories(docs, chain, names).collect()
    assert judged and all(r.categories.toxic < 0.5 for r in judged)


def test_later_categories_use_the_steps_they_learned():
    """The second category holds where the first is neither clear nor absent,
    which no single weight for its probability can say."""
    earlier = np.repeat([[0.0], [0.5], [1.0]], 500, axis=0)
    middle = earlier[:, 0] == 0.5
    rows = [np.zeros(0, np.int64)] * 1500
    weights = toxicity.fit(rows, earlier, 0, middle)
    assert ((toxicity.predict(rows, earlier, weights) >= 0.5) == middle).all()


def test_classifiers_learn_and_take_odd_rows(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bcdfg" for b in "aeiou"]
    rows = [(i, " ".join(rng.choices(words, k=30)) + (" nasty" if i % 3 == 0 else "") + (" $$$!! x$$$" if i % 4 == 0 else "")) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = table.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 4 <> 0) AS quality", "int(doc_id % 3 = 0) AS toxic")
    scores = {r.doc_id: r.score for r in quality.score_quality(table, labels).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 != 0) for i in range(300, 400)]) > 0.95 and len(scores) == 402
    chain, names = toxicity.document_chain(table, labels)
    judged = {r.doc_id: r.categories.toxic for r in toxicity.with_categories(table, chain, names).collect()}
    assert np.mean([(judged[i] >= 0.5) == (i % 3 == 0) for i in range(300, 400)]) > 0.95 and judged[400] < 0.5


def test_the_whole_of_a_long_word_counts():
    grams = quality.ShapeGrams()
    start = "aB1-" * 20
    assert set(grams(start + "x=y;" * 20)) - set(grams(start + "(0)," * 20))
    assert len(grams(start + "x=y;" * 20)) > len(grams("aB1-" * 8))


def test_a_labelled_id_that_repeats_is_one_example(spark):
    docs = spark.createDataFrame([(1, "a")] * 50 + [(1, None), (2, "b"), (3, "c"), (None, "d")], "key long, text string")
    labels = spark.createDataFrame([(1, True), (1, True), (2, False), (None, True)], "key long, good boolean")
    assert sorted(map(tuple, linear.labelled_examples(docs, labels, 2).collect())) == [(1, "a", True), (2, "b", False)]


def test_repeated_rows_do_not_change_the_classifiers(spark):
    rows = [(i, f"plain words {'nasty' if i % 2 else 'kind'} {'$!' * (i % 3)}") for i in range(60)]
    once = spark.createDataFrame(rows, "doc_id long, text string")
    often = once.unionByName(spark.createDataFrame(rows[:1] * 500, once.schema))
    labels = once.selectExpr("doc_id", "int(doc_id % 3 = 0) AS quality", "int(doc_id % 2) AS toxic")
    a, b = (toxicity.document_chain(docs, labels)[0] for docs in (once, often))
    assert a.words == b.words and all(map(np.array_equal, a.weights, b.weights))
    a, b = ({r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()} for docs in (once, often))
    assert a == b


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        simhash_dedup.near_duplicates(none), exact_dedup.exact_duplicates(none), line_dedup.drop_repeated_lines(none),
        mixing.mix(none, mixing.PRODUCTION), vector_dedup.similar_vectors(vectors),
        packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    ):
        assert result.count() == 0
