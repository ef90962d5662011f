"""Removal of repeated lines against comparing all pairs, on texts made up for
the test."""

import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from basketry.llm import line_dedup


def edits(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_edit_distances():
    rng = random.Random(4)
    for _ in range(3000):
        x = "".join(rng.choices("abc", k=rng.randint(0, 12)))
        y = "".join(rng.choices("abc", k=rng.randint(0, 12))) if rng.random() < 0.5 else x.replace("a", "bc", 2)
        distance = edits(x, y)
        for most in range(14):
            assert line_dedup.within_edits(x, y, most) == (distance <= most), (x, y, most)


def test_edit_distances_of_many_pairs_at_once():
    rng = random.Random(6)
    for letters, size in (("abc", 12), ("aé一😀", 30), ("abcdefgh ", 90)):
        x = ["".join(rng.choices(letters, k=rng.randint(0, size))) for _ in range(150)]
        y = [t.replace("a", "bc", rng.randint(0, 9)) if rng.random() < 0.7 else rng.choice(x) for t in x]
        distances = np.array([edits(*pair) for pair in zip(x, y)])
        for change in (-2, -1, 0, 1, 5):
            most = np.maximum(distances + change, 0)
            want = (distances <= most).tolist()
            assert line_dedup.pairs_within_edits(list(zip(x, y)), most).tolist() == want
            assert line_dedup.all_within_edits(np.array(x, object), np.array(y, object), most).tolist() == want


def test_lines_that_share_several_fingerprints_are_compared_once():
    lines = np.array(["one two three four five", "one two three four fives"] * 2, object)
    groups, names = np.array([3, 3, 8, 8]), np.array([1, 2, 1, 2])
    earlier = np.array([[0, 0], [0, 0], [3, 0], [0, 3]])
    assert len(line_dedup.similar_lines(groups, names, lines, 0.8, earlier)) == 1
    assert len(line_dedup.similar_lines(groups[2:], names[2:], lines[2:], 0.8, earlier[2:])) == 0
    assert len(line_dedup.similar_lines(groups[2:], names[2:], lines[2:], 0.8, earlier[:2])) == 1


def test_marks_do_not_depend_on_the_batch():
    lines = ["a a a b", "", "One two  three", " \t", "w " * 70_000 + "x", "É é", "one TWO three", " ".join("abcdefghijklmnopq")]
    together = line_dedup.line_marks(pd.Series(lines))
    for i, line in enumerate(lines):
        assert line_dedup.line_marks(pd.Series([line])).iloc[0].tolist() == together.iloc[i].tolist()
        assert (together["name"][i] == 0) == (not line.strip())
    assert together.iloc[2].tolist() == together.iloc[6].tolist()


def marks_shared(x, y):
    a, b = (set(line_dedup.line_marks(pd.Series([line])).iloc[0, 1:]) - {0} for line in (x, y))
    return bool(a & b)


def test_one_changed_word_is_found():
    """At least nine tenths of near copies, in lines of 5 to 100 words; all
    that are missed have fingerprints too far apart."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(5000)]
    for size in (5, 8, 10, 20, 41, 100):
        lines = [rng.choices(words, k=size) for _ in range(300)]
        copies = [[*line[:at], rng.choice(words), *line[at + 1 :]] for line in lines for at in [rng.randrange(size)]]
        texts = np.array([" ".join(line) for pair in zip(lines, copies) for line in pair], object)
        found = line_dedup.similar_lines(np.repeat(np.arange(300), 2), np.arange(600), texts, 0.8)
        assert len(found) >= 0.97 * 300, (size, len(found))


def test_lines_with_one_word_changed_always_meet():
    """Changed, added or removed, in lines of 5 to 100 words."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(5000)]
    for size in [*range(5, 30), 41, 60, 99, 100]:
        for at in range(size):
            line = rng.choices(words, k=size)
            for other in (line[:at] + ["new"] + line[at + 1 :], line[:at] + ["new"] + line[at:], line[:at] + line[at + 1 :]):
                assert marks_shared(" ".join(line), " ".join(other)), (size, at)


def test_separators_do_not_make_rows_of_a_table_alike():
    rows = [" | ".join(f"{column}{row}" for row in range(20)) for column in ("price", "weight")]
    assert not marks_shared(*rows)
    assert marks_shared(rows[0], rows[0].replace("price3 ", "other "))
    assert marks_shared("a b c d e f g h", "a b c d e f g x")


def test_plain_rewrites_never_take_fewer_edits_than_needed():
    rng = random.Random(5)
    for _ in range(2000):
        x = rng.choices(["a", "bb", "abc", "bcd"], k=rng.randint(1, 8))
        y = x[: rng.randint(0, 4)] + rng.choices(["a", "x", "abcd"], k=rng.randint(1, 2)) + x[rng.randint(0, 5) :]
        distance = edits(" ".join(x), " ".join(y))
        assert not any(line_dedup.near_rewrite(x, y, most) for most in range(distance))
        assert line_dedup.near_rewrite(x, x, 0)


@pytest.mark.parametrize("group", [4_096, 5])
def test_one_line_of_every_group_stays(spark, monkeypatch, group):
    """Equal results when crowded groups are dealt to many tasks."""
    monkeypatch.setattr(line_dedup, "GROUP_LINES", group)
    rng = random.Random(2)
    words = [f"word{i}" for i in range(400)]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    lines += [line.replace(" word1", " changed", 1) for line in lines[:40]]  # near copies
    lines += [f"the same start of a line that goes on in its own way {' '.join(rng.choices(words, k=12))}" for _ in range(30)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 10]) for i in range(0, len(lines), 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()]
    root = np.arange(len(lines))
    for j, y in enumerate(lines):
        for i, x in enumerate(lines[:j]):
            longest = max(len(x), len(y))
            common = (Counter(x.split()) & Counter(y.split())).total() / max(len(x.split()), len(y.split()))
            if x == y or common >= 2 / 3 and edits(x, y) <= longest * 0.2 + 1e-9 and marks_shared(x, y):
                root[root == root[j]] = root[i]
    first = {root[i]: i for i in reversed(range(len(lines)))}
    kept = [line for i, line in enumerate(lines) if first[root[i]] == i]
    assert len(kept) < len(lines) - 30
    assert [line for text in got for line in text.split("\n") if line] == kept


def test_memory_does_not_grow_with_the_number_of_groups():
    rng = random.Random(9)
    words = [f"word{i}" for i in range(5000)]
    peaks = []
    for groups in (3_000, 12_000):
        lines = [rng.choices(words, k=60) for _ in range(groups)]
        texts = np.array([" ".join(line) for first in lines for line in (first, [*first[:-1], "changed"])], object)
        tracemalloc.start()
        found = line_dedup.similar_lines(np.repeat(np.arange(groups), 2), np.arange(2 * groups), texts, 0.8)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(found) == groups
    assert peaks[1] < 2 * peaks[0], peaks


def test_a_crowded_group_is_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    def rows_of_task(groups, names, lines, min_similarity, earlier):
        return pd.DataFrame({"a": [len(lines)], "b": [0]})

    sizes = []

    def no_groups(links):
        sizes.extend(row.a for row in links.collect())
        return links.selectExpr("a AS node", "b AS component").limit(0)

    monkeypatch.setattr(line_dedup, "GROUP_LINES", 8)
    monkeypatch.setattr(line_dedup, "similar_lines", rows_of_task)
    monkeypatch.setattr(line_dedup, "connected_components", no_groups)
    lines = [f"all of these lines start alike x{i} y{i} z{i} v{i} w{i} u{i}" for i in range(200)]
    docs = spark.createDataFrame([(1, 1, "\n".join(lines))], "document long, id long, text string")
    line_dedup.repeated_lines(docs, 0.8)
    assert sum(sizes) > 200 * 20  # every line meets all others
    assert max(sizes) <= 200, sorted(sizes)[-5:]


def test_defined_cases(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"{long}\nunique one\n\nx"), (2, f"{long.upper()}\nother"), (3, None), (4, ""), (5, "X\nx"), (5, "X\nx"), (None, "y")]
    table = spark.createDataFrame([(*r, "a", "b", 7) for r in rows], "doc_id long, text string, document string, dropped string, dropped_lines int")
    got = line_dedup.drop_repeated_lines(table)
    assert got.columns == table.columns
    assert sorted((r.doc_id or 0, r.text or "", r.document, r.dropped, r.dropped_lines) for r in got.collect()) == [
        (0, "y", "a", "b", 0), (1, f"{long}\nunique one\n\nx", "a", "b", 0), (2, "other", "a", "b", 1),
        (3, "", "a", "b", 0), (4, "", "a", "b", 0), (5, "", "a", "b", 2), (5, "", "a", "b", 2),
    ]
    assert line_dedup.drop_repeated_lines(table.limit(0)).collect() == []


def test_text_of_very_many_equal_lines(spark):
    docs = spark.createDataFrame([(1, "same line\n" * 200_000)], "doc_id long, text string")
    start = time.monotonic()
    assert line_dedup.drop_repeated_lines(docs).first().text == "same line\n"
    assert time.monotonic() - start < 60
