"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict formats find the sure cases.  For the others, generous generators
propose spans that may overlap; boosted trees, which learned from the sure
cases how such spans are built and what stands around them, judge the
proposals; and those above their kind's threshold are added.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.trees import TreeEnsemble
from basketry.session import compact, cut_lineage, ensure_checkpoint_dir
from basketry.sources import warehouse
from basketry.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")

# Sure formats.  They match from the start of a run of digits only, which
# finds the same spans and keeps long runs linear.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Generators of proposals.
NUMBERS = re.compile(r"(?<!\w)\+?\(?[0-9]+(?:[ ().:/-]{1,3}[0-9]+)*(?!\w)")
AT = re.compile(r" ?@ ?| ?[\[({] ?at ?[\])}] ?| at ", re.IGNORECASE)
SPELLED_DOMAIN = re.compile(r"[\w-]{1,63}(?:(?:\.| ?[\[({] ?dot ?[\])}] ?| dot )[\w-]{1,63}){1,8}", re.IGNORECASE)
SPELLED_LOCAL = re.compile(r"[\w.%+-]{1,64}\Z")
WORDS = re.compile(r"[^\W\d_]+")
#: Characters around a proposal that are read for its neighbouring words.
AROUND = 40
#: Thresholds are whole multiples of 1 / STEPS.
STEPS = 10_000
PROPOSAL = "struct<kind:int,start:int,end:int,sure:boolean,before:string,after:string,shape:array<float>>"
SPAN = "struct<kind:int,start:int,end:int>"


def is_card(digits: str) -> bool:
    """12 to 19 digits that pass the Luhn check."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, each as far to the left as it reaches, without overlap."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and not NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = max(end, at + 1)  # what follows may not reach over this sign
        at = text.find("@", max(end, at + 1))


def sure_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all spans of the strict formats, by start and kind."""
    found = [(0, *span) for span in email_spans(text)]
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        if is_card(re.sub("[ -]", "", match[0]) if len(match[0]) < 40 else ""):
            found.append((2, *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((3, *match.span()))
    return sorted(found, key=lambda s: (s[1], s[0]))


def proposals(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans that could be personal data: spelled-out addresses, and chains of
    numbers, whole and in parts: what stands between blanks, and two to four
    of these in a row from the start of the chain or an opening mark."""
    for match in AT.finditer(text):
        domain = SPELLED_DOMAIN.match(text, match.end())
        local = SPELLED_LOCAL.search(text, max(0, match.start() - 64), match.start()) if domain else None
        if local:
            yield 0, local.start(), domain.end()
    for match in NUMBERS.finditer(text):
        parts = {match.span()}
        if " " in match[0]:
            pieces = [p.span() for p in re.compile("[^ ]+").finditer(text, *match.span())]
            parts |= set(pieces)
            for i, (start, _) in enumerate(pieces):
                if i == 0 or text[start] in "+(":
                    parts |= {(start, end) for _, end in pieces[i + 1 : i + 4]}
        for start, end in sorted(parts):
            if not 7 <= end - start <= 40:
                continue
            piece = text[start:end]
            digits = sum(map(str.isdigit, piece))
            if [len(g) < 4 for g in re.findall("[0-9]+", piece)] == [True] * 4:
                yield 1, start, end
            if 12 <= digits <= 19:
                yield 2, start, end
            if 7 <= digits <= 15:
                yield 3, start, end


def shape(text: str, kind: int, start: int, end: int) -> list[float]:
    """How a span is built and what touches it.  The marks that make a case
    sure (a plus sign, a check digit, an at sign) are left out, so that
    spans without them can resemble the sure ones."""
    piece = text[start:end].lstrip("+")
    groups = [len(g) for g in re.findall("[0-9]+", piece)] or [0]
    before, after = text[start - 1 : start], text[end : end + 1]
    touches = [float(c.isalpha()) + 2 * float(c.isdigit()) + 4 * float(c in "=\"'/#_") if c else -1.0 for c in (before, after)]
    marks = [float(piece.count(c)) for c in " .-(/:"]
    letters = float(sum(map(str.isalpha, piece)))
    of_kind = [float(kind == k) for k in range(len(KINDS))]
    return [*of_kind, float(sum(groups)), float(len(groups)), float(max(groups)), float(min(groups)),
            float(groups[0]), float(groups[-1]), letters, *marks, *touches]


def read_text(text: str | None) -> tuple[list, list]:
    """Sure spans and proposals of one text."""
    text = text or ""
    sure = sure_spans(text)
    known, taken = set(sure), np.array([s[1:] for s in sorted(sure, key=lambda s: s[1])]).reshape(-1, 2)
    reach = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]
    found = []
    for kind, start, end in proposals(text):
        span = (kind, start, end)
        at = int(np.searchsorted(taken[:, 0], end))  # sure spans that begin before this one ends
        if span not in known and at and reach[at - 1] > start:
            continue  # overlaps a sure span of other extent: neither example nor addition
        before = WORDS.findall(text, max(0, start - AROUND), start)
        after = WORDS.search(text, end, end + AROUND)
        found.append(
            (kind, start, end, span in known, before[-1].lower() if before else "", after[0].lower() if after else "",
             shape(text, kind, start, end))
        )
    return sure, found


class Judge:
    """Boosted trees over shapes and neighbouring words, and the lowest step of
    probability at which a proposal of each kind is taken."""

    def __init__(self, words: dict[str, float], trees: TreeEnsemble | None, least: list[int]):
        self.words, self.trees, self.least = words, trees, least

    def features(self, found: list) -> np.ndarray:
        near = [[self.words.get("<" + f["before"], 0.0), self.words.get(">" + f["after"], 0.0)] for f in found]
        return np.hstack([np.array([f["shape"] for f in found], float), near])

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        count = len(self.trees.trees)
        return 1 / (1 + np.exp(-2 * self.trees.margins(x, [count])[count]))

    def steps(self, x: np.ndarray) -> np.ndarray:
        return np.floor(self.probabilities(x) * STEPS).astype(int)

    def chosen(self, found: list) -> list[tuple[int, int, int]]:
        """Proposals above their threshold, the likeliest first, without overlap."""
        found = [f for f in found if not f["sure"]]
        if self.trees is None or not found:
            return []
        x = self.features(found)
        likely, steps = self.probabilities(x), self.steps(x)
        taken: list[tuple[int, int, int]] = []
        for i in np.argsort(-likely, kind="stable"):
            kind, start, end = found[i]["kind"], found[i]["start"], found[i]["end"]
            if steps[i] >= self.least[kind] and all(end <= s or start >= e for _, s, e in taken):
                taken.append((kind, start, end))
        return taken


def word_weights(examples: DataFrame, least: int = 5) -> dict[str, float]:
    """How much likelier words stand beside sure spans than beside others:
    log ratios, for words seen at least ``least`` times."""
    sides = F.explode(F.array(F.concat(F.lit("<"), "before"), F.concat(F.lit(">"), "after")))
    counts = examples.select("sure", "n", sides.alias("word")).groupBy("word").agg(
        F.sum(F.when(F.col("sure"), F.col("n")).otherwise(0)).alias("yes"),
        F.sum(F.when(F.col("sure"), 0).otherwise(F.col("n"))).alias("no"),
    )
    counts = cut_lineage(counts)
    size = counts.agg(*[(F.coalesce(F.sum(c), F.lit(0)) + F.count(F.lit(1))).alias(c) for c in ("yes", "no")]).first()
    often = counts.where(F.col("yes") + F.col("no") >= least).collect()
    return {r.word: float(np.log((r.yes + 1) / size.yes * size.no / (r.no + 1))) for r in often}


def fit_judge(examples: DataFrame, precision: float, trees: int, depth: int) -> Judge:
    """Learn from one half of the examples, set thresholds with the other.

    ``examples`` has a row for every different proposal with the number ``n``
    of its occurrences, and ``learn`` tells the halves apart."""
    spark = examples.sparkSession
    learned = examples.where("learn")
    if learned.select("sure").distinct().count() < 2:
        return Judge({}, None, [])
    judge = Judge(word_weights(learned), None, [])

    @F.pandas_udf("array<double>")
    def features(before: pd.Series, after: pd.Series, shape: pd.Series) -> pd.Series:
        found = [{"before": b, "after": a, "shape": s} for b, a, s in zip(before, after, shape)]
        return pd.Series(list(judge.features(found)), dtype=object)

    counted = examples.withColumn("x", features("before", "after", "shape"))
    counted = cut_lineage(counted.groupBy("learn", "kind", "sure", "x").agg(F.sum("n").cast("double").alias("n")))
    table = counted.where("learn").select(F.col("sure").cast("double").alias("label"), array_to_vector("x").alias("features"), "n")
    size = table.agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n")).first()
    # a leaf stands for five proposals or more, equal ones counted
    fitted = GBTClassifier(
        maxIter=trees, maxDepth=depth, seed=7, weightCol="n", minWeightFractionPerNode=min(5 / size.n, 0.49)
    ).fit(compact(table, size.rows))
    folder = os.path.join(ensure_checkpoint_dir(spark), f"personal-data-{uuid.uuid4().hex}")
    fitted.write().save(folder)
    judge.trees = TreeEnsemble.from_saved(spark, folder, fitted.numFeatures)
    warehouse.remove_folder(spark, folder)

    @F.pandas_udf("int")
    def step(x: pd.Series) -> pd.Series:
        return pd.Series(judge.steps(np.stack(x)) if len(x) else [], dtype="int32")

    # at most STEPS + 1 rows a kind, however many proposals
    held_out = counted.where("NOT learn").groupBy("kind", step("x").alias("step"))
    found = held_out.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("sure").cast("int")).alias("sure")).toPandas()
    for kind in range(len(KINDS)):
        own = found[found["kind"] == kind].sort_values("step", ascending=False)
        taken = own["n"].cumsum()
        good = own["step"][(own["sure"].cumsum() >= precision * taken) & (taken >= 10)]
        judge.least.append(int(good.iloc[-1]) if len(good) else STEPS + 1)
    return judge


def find_personal_data(
    docs: DataFrame,
    precision: float = 0.9,
    trees: int = 20,
    depth: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row (id, sure, added) per document.

    Both columns are arrays of (kind, start, end): ``kind`` is a place in
    KINDS, and the span runs from code point ``start`` up to ``end``.  ``sure``
    has every span of the strict formats, which may overlap between kinds.
    ``added`` has further spans that resemble them, overlapping no other.

    The trees learn from one half of all proposals, dealt by a hash; those of
    strict format count as personal and all others as not.  A kind's threshold
    is the lowest at which at least ``precision`` of the proposals taken in the
    other half are of strict format; a kind that never gets there, or has fewer
    than ten proposals in that half, adds nothing.
    Null and empty texts have no spans, repeated rows are read each, and
    other columns are ignored."""

    @F.pandas_udf(f"sure array<{SPAN}>, found array<{PROPOSAL}>")
    def read(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([read_text(t) for t in texts], columns=["sure", "found"])

    parts = docs.select(F.col(id_col), read(F.col(text_col)).alias("read")).select(id_col, "read.sure", "read.found")
    parts = cut_lineage(parts)
    every = parts.where("size(found) > 0").select(id_col, F.explode("found").alias("f")).select(id_col, "f.*")
    learn = F.xxhash64(id_col, "kind", "start", "end") % 2 == 0
    different = every.groupBy(learn.alias("learn"), "kind", "sure", "before", "after", "shape")
    judge = fit_judge(cut_lineage(different.agg(F.count(F.lit(1)).alias("n"))), precision, trees, depth)

    @F.pandas_udf(f"array<{SPAN}>")
    def choose(found: pd.Series) -> pd.Series:
        return pd.Series([judge.chosen(list(f)) for f in found], dtype=object)

    return parts.select(id_col, "sure", choose("found").alias("added"))


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets;
    spans that overlap become one.  Ids must be unique."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text, spans):
            if text is None or spans is None:
                return text
            out, end = [], 0
            for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= end:
                    out += [text[end : s["start"]], f"<{KINDS[s['kind']]}>"]
                end = max(end, s["end"])
            return "".join([*out, text[end:]])

        return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)

    spans = found.select(F.col(id_col).alias("__id"), F.concat("sure", "added").alias("__spans"))
    joined = docs.join(spans, docs[id_col] == F.col("__id"), "left")
    return joined.withColumn(text_col, replace(F.col(text_col), "__spans")).select(docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """What personal data does every document hold, and where?"""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
        return F.array_join(F.transform(by_start, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return find_personal_data(docs).select(
        "doc_id",
        *counts,
        F.sha2(listed(F.col("sure")), 256).alias("base_sha256"),
        listed(F.concat("sure", "added")).alias("spans"),
    )
