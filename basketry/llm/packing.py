"""Packing of tokenised documents into training sequences of fixed length.

Only the numbers of pieces per length are needed to plan the sequences, so
the plan is small whatever the size of the corpus.  Lengths that fill a
sequence exactly are combined first: a long piece's gap is looked up among
single lengths, sums of two and sums of three, as long as pieces of those
lengths are left.  What remains is packed by best fit.  The plan is then
applied to all pieces, each of which finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.session import cut_lineage
from basketry.sources.tables import table_path

PIECES = "piece int, start long, length long, ids_crc32 long"
#: Words whose tokens a worker remembers.
REMEMBERED = 1_000_000
#: How the vocabulary writes a token's leading space.
SPACE = "\u0120"
#: A space before other white space or at the end of a text.
SPACE_RUN = re.compile(r" (?=\s|$)")
#: Groups into which the pieces of one length are dealt to be numbered.
GROUPS = 256


class WordTokens:
    """Token ids of texts as little-endian unsigned 32-bit numbers.  Texts are
    tokenised word by word, and repeated words are looked up; this gives the
    ids of the whole text, since no token reaches from another character into
    the space after it.  Texts with runs of white space are tokenised whole."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def __call__(self, text: str) -> bytes:
        if "\0" in text or SPACE_RUN.search(text):
            return self._encode(text).tobytes()
        first, *words = text.replace(" ", "\0 ").split("\0")
        if new := set(words).difference(self.known):
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = set(words)
            ids = self._encode("".join(new))
            starts = (4 * np.flatnonzero(self.after_space[ids])).tolist()
            data = ids.tobytes()
            self.known.update(zip(new, map(data.__getitem__, map(slice, starts, [*starts[1:], len(data)]))))
        return self._encode(first).tobytes() + b"".join(map(self.known.__getitem__, words))


def tokenised_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids_crc32): every document's ids, closed by
    ``end_id``, in one piece, or in pieces of ``capacity`` if it is longer;
    then the first piece takes what is over."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = WordTokens(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = (tokens(text) if text else b"") + end
                total = len(ids) // 4
                start, stop = 0, total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop = stop, stop + capacity
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return docs.mapInPandas(cut, f"id long, {PIECES}").withColumnRenamed("id", id_col)


def plan_sequences(pieces: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, times): which lengths go into one sequence, and how many such
    sequences to make.  ``pieces`` has the number of pieces per length.  Every
    step uses up a length, so the plan has few entries for any number."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...]) -> bool:
        times = min(left[x] // n for x, n in Counter(lengths).items())
        if times:
            plan.append((tuple(sorted(lengths, reverse=True)), int(times)))
            for x in lengths:
                left[x] -= times
        return bool(times)

    def fill(used: tuple[int, ...], gap: int) -> bool:
        """Complete ``used`` with one, two or three lengths that sum to gap."""
        if gap == 0:
            return take(used)
        if left[gap] and take((*used, gap)):
            return True
        there = np.flatnonzero(left[: gap + 1])[::-1]
        for a in there[left[gap - there] > 0]:
            if take((*used, int(a), int(gap - a))):
                return True
        for a in there[pair_sums[gap - there]]:
            rest = gap - a
            for b in there[(there < rest) & (left[np.maximum(rest - there, 0)] > 0)]:
                if take((*used, int(a), int(b), int(rest - b))):
                    return True
        return False

    pair_sums = np.zeros(capacity + 1, bool)
    for longest in range(capacity, 0, -1):
        if left[longest]:
            there = (left > 0).astype(np.float64)
            size = 2 * capacity + 2
            sums = np.fft.irfft(np.fft.rfft(there, size) ** 2, size)[: capacity + 1]
            pair_sums = sums > 0.5
            while left[longest] and fill((longest,), capacity - longest):
                pass
    while left.any():
        lengths, gap = [], capacity
        spare = left.copy()
        while len(fitting := np.flatnonzero(spare[: gap + 1])):
            lengths.append(int(fitting[-1]))
            spare[lengths[-1]] -= 1
            gap -= lengths[-1]
        take(tuple(lengths))
    return plan


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: their sequence and
    their place in it.  Pieces need a ``length`` from 1 to ``capacity``;
    ``order`` names the columns that tell them apart.  Sequences hold at most
    ``capacity`` and have no gaps."""
    pieces = cut_lineage(pieces)
    counts = {r["length"]: r["count"] for r in pieces.where(F.col("length") < capacity).groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)

    # one entry for each length of each kind of sequence: the ranks it covers
    entries, used, sequences = [], Counter(), 0
    for lengths, times in plan:
        offsets = np.cumsum((0, *lengths))
        for length, n in Counter(lengths).items():
            first = lengths.index(length)
            entries.append((length, used[length], sequences, offsets[first], n))
            used[length] += n * times
        sequences += times
    table = np.array(sorted(entries), np.int64).reshape(-1, 5).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy("int64"), rank.to_numpy("int64")
        big = np.int64(1) << 50
        at = np.searchsorted(table[0] * big + table[1], lengths * big + ranks, side="right") - 1
        _, start, sequence, offset, n = table[:, at]
        return pd.DataFrame(
            {"sequence_id": sequence + (ranks - start) // n, "offset": offset + (ranks - start) % n * lengths}
        )

    part = pieces.where(F.col("length") < capacity).withColumn("group", F.pmod(F.xxhash64(*order), F.lit(GROUPS)))
    before = (
        part.groupBy("length", "group")
        .count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count"))
        .drop("count")
    )
    numbered = part.withColumn("nth", F.row_number().over(Window.partitionBy("length", "group").orderBy(*order)) - 1)
    placed = (
        numbered.join(before, ["length", "group"])
        .withColumn("place", place("length", F.col("nth") + F.col("before")))
        .select(*pieces.columns, "place.*")
    )
    full = pieces.where(F.col("length") == capacity).select(
        "*", (F.monotonically_increasing_id() + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return placed.unionByName(full)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """One row per piece of a document: (id, piece, start, length, ids_crc32,
    sequence_id, offset).

    Null and empty texts are a single end token.  Texts of any length are
    packed whole; repeated rows are packed as often as they occur; other
    columns are ignored; no rows give no rows."""
    return pack(tokenised_pieces(docs, tokenizer_path, capacity, id_col=id_col), capacity, [id_col, "piece"])


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where does every document stand in the training sequences of 2,048
    tokens?  The tokenizer's folder defaults to TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), tokenizer)
