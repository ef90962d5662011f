"""Spelling variants of words, by letter counts and edit distance.

Words that differ by one inserted, deleted or replaced letter have nearly the
same letter counts: the squared distance of their count vectors is at most
two.  Words are dealt to blocks by length, and the distances of two blocks of
equal or adjacent lengths come from one matrix product.  The few pairs that
remain are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import cut_lineage

WORD = re.compile("[a-zÀ-ÿ]+")
BREAK = re.compile("[^a-zÀ-ÿ]")
#: Characters of a text whose words are listed at a time.
PIECE = 1 << 20
#: Different words that a worker counts before it passes them on.
COUNTED = 400_000
#: Words of one block, and of one matrix product within it.
BLOCK, TILE = 16_384, 1_024
#: Letter counts kept apart; letters beyond a to z share the last ones.
LETTERS = 32


def lower_ascii(text: str) -> str:
    """The text with A to Z in lower case and all else as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def words_of(text: str) -> Iterator[list[str]]:
    """The lower-cased words of a text, in lists of bounded size."""
    text, start = lower_ascii(text), 0
    while start < len(text):
        gap = BREAK.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield WORD.findall(text, start, end)
        start = end


def counted_words(counts: Counter) -> pd.DataFrame:
    return pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": list(counts.values())})


def word_counts(docs: DataFrame, min_length: int, text_col: str = "text") -> DataFrame:
    """Words of at least ``min_length`` letters with their occurrences ``n``."""

    def count(batches):
        counts = Counter()
        for part in batches:
            for text in part["text"].dropna():
                for words in words_of(text):
                    counts.update(w for w in words if len(w) >= min_length)
                if len(counts) > COUNTED:
                    yield counted_words(counts)
                    counts.clear()
        yield counted_words(counts)

    found = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """Words of one length, ordered so that neighbours have similar counts."""

    def __init__(self, words: np.ndarray, n: np.ndarray):
        codes = np.array([np.frombuffer(w.encode("utf-16-le"), "<u2") for w in words]).astype(np.uint8)
        bins = np.where(codes < 128, codes - 97, 26 + codes % (LETTERS - 26))
        counts = np.zeros((len(words), LETTERS), np.int64)
        for letters in bins.T:
            counts[np.arange(len(words)), letters] += 1
        telling = np.argsort(-counts.var(0))[:6]
        by_counts = np.lexsort(counts[:, telling].T[::-1])
        self.words, self.n, self.codes, counts = words[by_counts], n[by_counts], codes[by_counts], counts[by_counts]
        # 32-bit floats hold these sums exactly up to this length
        kind = np.float32 if codes.shape[1] < 2_000 else np.float64
        squares, ones = (counts**2).sum(1, keepdims=True), np.ones((len(words), 1))
        self.left = np.hstack([counts, squares, ones]).astype(kind)
        self.right = np.hstack([-2 * counts, ones, squares]).astype(kind)
        self.tiles = [slice(i, i + TILE) for i in range(0, len(words), TILE)]
        self.lowest = np.array([counts[t].min(0) for t in self.tiles])
        self.highest = np.array([counts[t].max(0) for t in self.tiles])


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by exactly one edit; those of ``b`` are as
    long as those of ``a`` or one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    end = np.ones((len(a), 1), bool)
    ahead = np.hstack([a != b[:, :-1], end]).argmax(1)
    behind = np.hstack([(a != b[:, 1:])[:, ::-1], end]).argmax(1)
    return ahead + behind >= a.shape[1]


def near_pairs(a: Words, b: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of words one edit apart; pairs within one
    block (``b is a``) come once."""
    length = b.codes.shape[1]
    for i, tile in enumerate(a.tiles):
        apart = np.maximum(0, np.maximum(a.lowest[i] - b.highest, b.lowest - a.highest[i]))
        for j in np.flatnonzero((apart**2).sum(1) <= 2):
            if a is b and j < i:
                continue
            distances = a.left[tile] @ b.right[b.tiles[j]].T
            x, y = np.divmod(np.flatnonzero(distances.ravel() <= 2), distances.shape[1])
            x, y = x + tile.start, y + b.tiles[j].start
            if a is b:
                x, y = x[x < y], y[x < y]
            for some in np.array_split(np.arange(len(x)), len(x) * length // (1 << 24) + 1):
                near = one_edit(a.codes[x[some]], b.codes[y[some]])
                yield x[some][near], y[some][near]


def best_of(words: Words, at: np.ndarray, others: Words, found: np.ndarray) -> pd.DataFrame:
    """For each word that has near ones, how many and the commonest of them."""
    by_name = np.argsort(np.argsort(others.words))  # as text, not by letter counts
    order = np.lexsort((by_name[found], -others.n[found], at))
    own, first, counts = np.unique(at[order], return_index=True, return_counts=True)
    best = found[order][first]
    return pd.DataFrame(
        {"word": words.words[own], "n_near": counts, "near": others.words[best], "near_n": others.n[best]}
    ).astype({"word": object, "near": object})


def compare_blocks(part: pd.DataFrame) -> pd.DataFrame:
    """Near words within one block, or between two."""
    sides = [Words(s["word"].to_numpy(), s["n"].to_numpy()) for _, s in part.groupby(["length", "block"], sort=True)]
    within = bool(part["within"].iloc[0])
    empty = pd.DataFrame({"word": [], "n_near": [], "near": [], "near_n": []})
    if not within and len(sides) < 2:
        return empty
    a, b = sides[0], sides[-1]
    pairs = list(near_pairs(a, b))
    x, y = (np.concatenate([p[k] for p in pairs] + [np.zeros(0, np.int64)]).astype(np.int64) for k in (0, 1))
    if within:
        return best_of(a, np.concatenate([x, y]), a, np.concatenate([y, x]))
    return pd.concat([best_of(a, x, b, y), best_of(b, y, a, x)])


def near_words(counted: DataFrame) -> DataFrame:
    """For each of the distinct words that has others one edit away: their
    number ``n_near``, the commonest one ``near`` (of equally common ones the
    first in code-point order) and its occurrences ``near_n``."""
    sized = counted.withColumn("length", F.length("word"))
    blocks = sized.groupBy("length").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = cut_lineage(blocks)
    longer = blocks.select((F.col("length") - 1).alias("length"), F.col("blocks").alias("longer"))
    shorter = blocks.select((F.col("length") + 1).alias("length"), F.col("blocks").alias("shorter"))
    dealt = (
        sized.join(blocks, "length")
        .join(longer, "length", "left")
        .join(shorter, "length", "left")
        .withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    )
    # a block meets itself, the others of its length and those of adjacent lengths
    meetings = F.expr(
        "concat(transform(sequence(0, blocks - 1), b -> struct("
        "   length AS low, least(b, block) AS a, length AS high, greatest(b, block) AS b)),"
        " if(longer IS NULL, array(), transform(sequence(0, longer - 1), b -> struct("
        "   length AS low, block AS a, length + 1 AS high, b AS b))),"
        " if(shorter IS NULL, array(), transform(sequence(0, shorter - 1), b -> struct("
        "   length - 1 AS low, b AS a, length AS high, block AS b))))"
    )
    meeting = dealt.select("word", "n", "length", "block", F.explode(meetings).alias("meeting")).withColumn(
        "within", F.expr("meeting.low = meeting.high AND meeting.a = meeting.b")
    )
    found = meeting.groupBy("meeting").applyInPandas(
        compare_blocks, "word string, n_near long, near string, near_n long"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rarity")).alias("near_n"))
    )


def spelling_variants(
    docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2, text_col: str = "text"
) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) per distinct word of all
    texts: runs of Latin letters, A to Z in lower case.

    Words have at least ``min_length`` letters and ``min_count`` occurrences
    ``n``.  ``n_near`` counts the words one edit away.  ``form`` is the
    commonest of them if it occurs at least ``ratio`` times as often, else
    null; ``root`` is the word at the end of the chain of forms.  Null and
    empty texts have no words, repeated rows count again, and columns other
    than the text are ignored."""
    if ratio < 2:
        raise ValueError("forms must be at least twice as common as their variants")
    counted = cut_lineage(word_counts(docs, min_length, text_col).where(F.col("n") >= min_count))
    is_form = F.col("near_n") >= ratio * F.col("n")
    words = cut_lineage(
        counted.join(near_words(counted), "word", "left").select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        )
    )
    # counts double with every form, so chains are short; each pass doubles the steps taken
    most = counted.agg(F.max("n")).first()[0] or 1
    steps = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(int(most).bit_length().bit_length()):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = cut_lineage(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return words.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
