"""Spelling variants against comparing all pairs, on words made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from basketry.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts, min_length=5, min_count=3):
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in n.items() if c >= min_count and len(w) >= min_length}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = ["".join(rng.choices("abÀÿ", k=rng.randint(4, 8))) for _ in range(200)] + ["x" * 3000, "x" * 2999 + "y"]
    weights = [2 ** rng.randint(0, 7) for _ in words]
    made = [" ".join(rng.choices(words, weights, k=rng.randint(0, 400))) for _ in range(40)]
    return [*made, made[0], made[1].upper(), None, "", " 123 ", "Ünder-score_ok×÷", ("x" * 3000 + " ") * 3, ("x" * 2999 + "y ") * 7]


def test_tiles_and_pieces(texts, monkeypatch):
    """Small tiles and pieces of text give the same pairs and words."""
    monkeypatch.setattr(spelling, "TILE", 3)
    monkeypatch.setattr(spelling, "PIECE", 50)
    assert [w for part in spelling.words_of(texts[0]) for w in part] == re.findall("[a-zÀ-ÿ]+", texts[0])
    words = sorted({w for part in map(spelling.words_of, texts[:20]) for ws in part for w in ws})
    sides = [spelling.Words(np.array([w for w in words if len(w) == k], object), np.ones(sum(len(w) == k for w in words))) for k in (5, 6)]
    for a, b in ((0, 0), (0, 1), (1, 1)):
        found = [frozenset((sides[a].words[i], sides[b].words[j])) for x in spelling.near_pairs(sides[a], sides[b]) for i, j in zip(*x)]
        assert len(found) == len(set(found))
        assert set(found) == {frozenset((v, w)) for v in sides[a].words for w in sides[b].words if one_edit(v, w)}


@pytest.mark.parametrize("block", [16_384, 20])
def test_all_variants_are_found(spark, texts, monkeypatch, block):
    """Also when many small blocks meet."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    got = spelling.spelling_variants(docs).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_force(texts)


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
