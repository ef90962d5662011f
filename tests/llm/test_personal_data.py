"""Personal data against the plain patterns, on texts made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from basketry.llm import personal_data as pd_

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def passes(kind, piece):
    digits = re.sub("[^0-9]", "", piece)
    if kind == 1:
        return all(int(p) <= 255 for p in piece.split("."))
    if kind == 2:
        total = sum(int(d) if i % 2 == 0 else int("0246813579"[int(d)]) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(k, *m.span()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if passes(k, m[0])]
    return sorted(found, key=lambda s: (s[1], s[0]))


def test_sure_spans_equal_the_plain_patterns():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices("aB1.@-+ (9025)%_é", k=rng.randint(0, 40)))
        assert pd_.sure_spans(text) == plain_spans(text), text
    long = "a" * 200_000 + "1" * 200_000 + "@x 4111 1111 1111 1111"
    assert pd_.sure_spans(long)[-1][0] == 2
    assert (1, 0, 9_006) in pd_.sure_spans("0" * 9_000 + ".1.1.1")


def test_documents_are_counted_by_kind(spark, tmp_path):
    """All addresses and numbers are made up for the test."""
    texts = ["a@b.example, c@d.example, 10.0.0.1", "+1 (555) 010-0199 or 4111 1111 1111 1111", "10.0.0.1 10.0.0.2 x@y.example", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pd_.document_personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        kinds = [k for k, _, _ in plain_spans(text or "")]
        assert [got[i][f"n_{name}"] for name in pd_.KINDS] == [kinds.count(k) for k in range(4)]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented phone numbers, nearly all with a plus sign, and other numbers."""
    rng = random.Random(6)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = []
    for i in range(300):
        plus = "" if i % 25 == 0 else "+"
        texts.append(f"please call {plus}1 ({digits(3)}) 555-{digits(4)} today, é order {digits(9)} is late")
    texts += [None, "", " ", "mail me: a.b@mail.example.com", "mail me: a.b@mail.example.com"]
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, sure string")


def test_numbers_like_sure_ones_are_added(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r for r in pd_.find_personal_data(docs).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        assert [tuple(s) for s in got[i].sure] == plain_spans(text or "")
        added = [text[s.start : s.end] for s in got[i].added]
        wanted = [re.search(r"1 \(.*?-\d+", text)[0]] if i % 25 == 0 and i < 300 else []
        assert added == wanted
    clean = {r.doc_id: r.text for r in pd_.redact(docs, pd_.find_personal_data(docs)).collect()}
    assert clean[303] == "mail me: <email>" and clean[300] is None and clean[301] == ""
    assert clean[0].startswith("please call <phone> today, é order ")


def test_every_proposal_is_learned_from(spark, monkeypatch):
    """Half of more proposals than a sample would hold, and all in the other
    half, on invented phone numbers."""
    seen = []

    def fit(examples, *options):
        seen.append({r.learn: r.n for r in examples.groupBy("learn").agg(F.sum("n").alias("n")).collect()})
        return pd_.Judge({}, None, [])

    monkeypatch.setattr(pd_, "fit_judge", fit)
    text = F.concat(F.repeat(F.lit("call +1 555 010 0199 now. "), 30), F.lit("order 555 010 019"))
    docs = spark.range(1_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    pd_.find_personal_data(docs)
    proposals = len(pd_.read_text(docs.first().text)[1])
    assert sum(seen[0].values()) == 1_000 * proposals > 20_000
    assert min(seen[0].values()) > 450 * proposals


def test_nothing_to_learn_from(spark, docs):
    assert pd_.find_personal_data(docs.limit(0)).collect() == []
    few = docs.where("doc_id IN (300, 301, 303)")
    assert [(r.doc_id, len(r.sure), r.added) for r in pd_.find_personal_data(few).orderBy("doc_id").collect()] == [
        (300, 0, []), (301, 0, []), (303, 1, []),
    ]
