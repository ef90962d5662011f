"""Removal of lines that repeat, exactly or nearly, within and across
documents.

A line is cut into blocks of words, each with a SimHash fingerprint: what
changes in one block leaves the fingerprints of the others as they are, so by
the pigeonhole principle near copies agree in at least one of them.  Lines are
joined on these fingerprints, those whose fingerprints as a whole are far
apart are left out, the others are verified by edit similarity, and of each
connected group one line stays.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.graph import connected_components, unite
from basketry.session import cut_lineage
from basketry.sources.tables import table_path

#: Characters of lines that are fingerprinted at a time, or one longer line.
BATCH_CHARS = 1 << 20
#: Any odd number that is large and has no pattern.
BASE = 0x9E3779B97F4A7C15
#: The bytes that separate words.
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
#: Words of a block at the start or end of a line: each about 3/4 of the next.
BLOCKS = np.array([0, 1, *sorted(k << i for i in range(30) for k in (2, 3))])
#: Words of a window, and the number of windows that stand for a line.
WINDOW, WINDOWS = 6, 3
#: Bits in which fingerprints of similar lines differ at most (those of
#: unrelated lines differ in 32 of 64), for lines of more than ``FEW_WORDS``.
MAX_BITS, FEW_WORDS = 24, 8
#: Sorts of words that are counted to tell how many two lines can share.
SORTS = 256
KEYS = [f"key{i}" for i in range(4 + WINDOWS)]
#: Words that are written anew in one line and in the other, few before many.
STEPS = sorted(((i, j) for i in range(7) for j in range(7) if i or j), key=sum)
#: Characters of the longest lines whose edits are counted for ``PAIRS`` pairs
#: at a time, and the number of such pairs that are gathered before.
PAIR_CHARS, PAIRS, WAITING = 4_096, 32, 512
#: Lines, and characters of lines, that are compared with each other in a task.
GROUP_LINES, GROUP_CHARS = 4_096, 1 << 24
#: Characters of lines that a task reads at a time, with ``SORTS`` more for each
#: line, unless one group has more.
PORTION_CHARS = 1 << 21
#: Up to so many places of lines (24 bytes each) are broadcast.
BROADCAST_ROWS = 1_000_000


def mixed_bits(values: np.ndarray) -> np.ndarray:
    """Each value spread evenly over 64 bits, by MurmurHash3's last step."""
    values = values.astype(np.uint64)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ values >> np.uint64(33)) * np.uint64(factor)
    return values ^ values >> np.uint64(33)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bits that are set in more than half of the hashes, for runs of
    ``sizes`` hashes that follow each other; 0 for empty runs.  All 64 bits of
    a run are counted at once, in binary digits that are added pair by pair."""
    found = np.zeros(len(sizes), np.uint64)
    starts = np.cumsum(sizes) - sizes
    hashes = np.append(hashes, np.uint64(0))  # the last one fills the ends of rows
    steps = np.where(sizes > 0, np.frexp(np.maximum(sizes, 1) - 1)[1], -1)  # additions until one count is left
    for n in range(steps.max(initial=-1) + 1):
        runs = np.flatnonzero(steps == n)
        places = np.arange(1 << n)
        digits = [hashes[np.where(places < sizes[runs, None], starts[runs, None] + places, -1)]]
        for _ in range(n):
            carry, added = np.uint64(0), []
            for digit in digits:
                a, b = digit[:, ::2], digit[:, 1::2]
                added.append(a ^ b ^ carry)
                carry = a & b | carry & (a ^ b)
            digits = [*added, carry]
        more, equal = np.zeros(len(runs), np.uint64), np.full(len(runs), ~np.uint64(0))
        for i in reversed(range(len(digits))):
            half = (-(sizes[runs] // 2 >> i & 1)).view(np.uint64)
            more |= equal & digits[i][:, 0] & ~half
            equal &= ~(digits[i][:, 0] ^ half)
        found[runs] = more
    return found


def word_hashes(text: np.ndarray, space: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each word of a text (bytes) that starts at ``starts``:
    its bytes as digits of a number to the base ``BASE``, mixed."""
    power = np.cumprod(np.full(len(text), BASE, np.uint64))
    back = np.cumprod(np.full(len(text), pow(BASE, -1, 1 << 64), np.uint64))
    digits = (text + np.uint64(1)) * ~space * power
    return (mixed_bits(np.add.reduceat(digits, starts) * back[starts]) >> np.uint64(32)).astype(np.int64)


def block_fingerprints(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash fingerprints of blocks of words, which also tell the blocks'
    sizes apart; 0 for empty blocks."""
    places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    prints = mixed_bits(majority_bits(words[places], sizes) + sizes.astype(np.uint64))
    return np.where(sizes > 0, prints, np.uint64(0))


def window_fingerprints(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """For lines of more than two windows, the windows with the smallest
    hashes, by ``WINDOWS`` hash functions; 0 for others.  They find long lines
    with changes in several places."""
    found = [np.zeros(len(sizes), np.uint64) for _ in range(WINDOWS)]
    long = np.flatnonzero(sizes > 2 * WINDOW)
    if len(long):
        windows = np.zeros(len(words), np.uint64)
        for i in range(WINDOW):
            windows = windows * np.uint64(BASE) + np.roll(words, -i)
        ends = np.column_stack([starts[long], starts[long] + sizes[long] - WINDOW + 1]).ravel()
        for seed, keys in enumerate(found, 1):
            hashes = np.append(mixed_bits(windows + np.uint64(seed)), np.uint64(0))
            keys[long] = np.minimum.reduceat(hashes, ends)[::2]
    return found


class Text:
    """Lines read as one text: its bytes in lower case, where words start, and
    the words' hashes with the first word and the number of words of each line."""

    def __init__(self, lines: list[str] | pd.Series | np.ndarray):
        self.bytes = np.frombuffer(("\n".join(lines) + "\n").lower().encode("utf-8", "replace"), np.uint8)
        self.space = SPACE[self.bytes]
        self.after_word = ~np.append(True, self.space[:-1])
        self.ends = np.flatnonzero(self.bytes == ord("\n"))
        starts = np.flatnonzero(~self.space & ~self.after_word)
        self.sizes = np.diff(np.searchsorted(starts, self.ends), prepend=0)
        self.words = np.zeros(0, np.uint64)
        if len(starts):
            self.words = mixed_bits(word_hashes(self.bytes, self.space, starts))
        self.one_letter = self.space[starts + 1]

    def telling_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, first words and sizes without words of one letter or sign,
        unless these are most of a line.  Signs between the cells of a table
        would otherwise decide the fingerprints of all its rows."""
        line = np.repeat(np.arange(len(self.sizes)), self.sizes)
        short = np.bincount(line[self.one_letter], minlength=len(self.sizes))
        kept = ~self.one_letter | (2 * short > self.sizes)[line]
        sizes = np.bincount(line[kept], minlength=len(self.sizes))
        return self.words[kept], np.cumsum(sizes) - sizes, sizes


def marks_of_text(lines: pd.Series) -> pd.DataFrame:
    """``line_marks`` of lines that are read as one text."""
    text = Text(lines)
    space, after_word, ends = text.space, text.after_word, text.ends
    words, first, sizes = text.telling_words()

    kept = ~space | after_word  # every word and one space after it
    spaced = np.where(space, ord(" "), text.bytes).astype(np.uint8)[kept].tobytes()
    cuts = [0, *np.cumsum(kept)[ends].tolist()]
    names = np.fromiter((xxhash.xxh64_intdigest(spaced[a:b]) for a, b in zip(cuts, cuts[1:])), "<u8", len(lines))

    # a line that is a tenth shorter has one of these two sizes of block as well
    size = BLOCKS[np.searchsorted(BLOCKS, sizes // 2, "right") - 1]
    smaller = BLOCKS[np.searchsorted(BLOCKS, sizes * 9 // 20, "right") - 1]
    smaller = np.where(smaller < size, smaller, 0)
    keys = [
        block_fingerprints(words, place, block) for block in (size, smaller) for place in (first, first + sizes - block)
    ]
    keys += window_fingerprints(words, first, sizes)
    found = {"name": np.where(sizes > 0, names | np.uint64(1), np.uint64(0)), **dict(zip(KEYS, keys))}
    return pd.DataFrame({name: values.view("<i8") for name, values in found.items()})


def line_marks(lines: pd.Series) -> pd.DataFrame:
    """A hash of the normalised line, which names it, and the fingerprints of
    its blocks and windows.  0 stands for none: a blank line has no name, a
    line of one word no blocks."""
    portion = lines.str.len().cumsum() // BATCH_CHARS
    found = [marks_of_text(part) for _, part in lines.groupby(portion)]
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame({n: [] for n in ["name", *KEYS]}, dtype="int64")


def without_equal_ends(x: str, y: str) -> tuple[str, str]:
    """What differs between two texts, both read backwards or both not."""
    for _ in range(2):  # equal characters at the start, then at the end
        low, high = 0, min(len(x), len(y))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if x[low:middle] == y[low:middle] else (low, middle - 1)
        x, y = x[low:][::-1], y[low:][::-1]
    return x, y


def within_edits(x: str, y: str, most: int) -> bool:
    """Whether at most ``most`` edits turn one text into the other, by bit
    vectors (Myers 1999) over what differs between their ends."""
    x, y = without_equal_ends(x, y)
    if max(len(x), len(y)) <= most or abs(len(x) - len(y)) > most or not x or not y:
        return max(len(x), len(y)) <= most
    places: dict[str, int] = {}
    for i, letter in enumerate(y):
        places[letter] = places.get(letter, 0) | 1 << i
    every, top, edits = (1 << len(y)) - 1, 1 << (len(y) - 1), len(y)
    more, less = every, 0  # where the distance grows or falls from one letter of y to the next
    for left, letter in zip(range(len(x) - 1, -1, -1), x):
        equal = places.get(letter, 0)
        across = ((equal & more) + more ^ more) | equal | less
        up, down = less | every & ~(across | more), more & across
        edits += bool(up & top) - bool(down & top)
        if edits - left > most:
            return False
        up, down = (up << 1 | 1) & every, down << 1 & every
        more, less = down | every & ~(equal | less | up), up & (equal | less)
    return edits <= most


def pairs_within_edits(pairs: list[tuple[str, str]], most: np.ndarray) -> np.ndarray:
    """``within_edits`` for many pairs of about the same length at once.

    The bit vectors only hold the places of the longer text that ``most`` edits
    allow beside a place of the shorter one (Hyyro 2003), and those of all pairs
    lie in one long number, each with a spare bit for what is carried over."""
    pairs = [(x, y) if len(x) <= len(y) else (y, x) for x, y in pairs]
    sizes = np.array([(len(x), len(y)) for x, y in pairs])
    ahead = sizes[:, 1] - sizes[:, 0]
    before = np.maximum(most - ahead, 0) // 2
    width, steps = int((ahead + 2 * before).max() + 9) // 8, int(sizes[:, 0].max())  # bytes of a pair, places
    equal = np.empty((steps, len(pairs), width), np.uint8)
    for i, (x, y) in enumerate(pairs):
        x = np.frombuffer(x.ljust(steps).encode("utf-32-le"), "<u4")
        y = np.frombuffer((" " * before[i] + y).ljust(steps + 8 * width)[: steps + 8 * width].encode("utf-32-le"), "<u4")
        beside = np.lib.stride_tricks.sliding_window_view(y, 8 * width)[:steps]
        equal[:, i] = np.packbits(beside == x[:, None], axis=1, bitorder="little")

    def number(parts) -> int:
        return int.from_bytes(b"".join(int(part).to_bytes(width, "little") for part in parts), "little")

    every = number([(1 << 8 * width - 1) - 1] * len(pairs))
    less = number((1 << int(n)) - 1 for n in before)  # where the distance falls or grows from one place to the next
    more, free = every ^ less, []
    for step in equal:
        same = int.from_bytes(step.tobytes(), "little")
        across = ((same & more) + more ^ more | same | less) & every
        free.append(across.to_bytes(width * len(pairs), "little"))  # steps in both texts that take no edit
        up, down, across = less | every ^ (across | more), more & across, across >> 1
        more, less = down | every ^ (across | up) & every, across & up
    place, pair = before + ahead, np.arange(len(pairs))
    free = np.frombuffer(b"".join(free), np.uint8).reshape(equal.shape)[:, pair, place // 8] >> place % 8 & 1
    edits = ahead + ((free == 0) & (np.arange(steps)[:, None] < sizes[:, 0])).sum(0)
    return edits <= most


def all_within_edits(x: np.ndarray, y: np.ndarray, most: np.ndarray) -> np.ndarray:
    """``within_edits`` for each pair of texts."""
    pairs = [without_equal_ends(*pair) for pair in zip(x, y)]
    longest = np.array([max(map(len, pair)) for pair in pairs], np.int64)
    found = longest <= most
    order = np.flatnonzero(~found)
    order = order[np.argsort(longest[order], kind="stable")]
    for part in np.split(order, range(PAIRS, len(order), PAIRS)):
        if len(part):
            found[part] = pairs_within_edits([pairs[i] for i in part], most[part])
    return found


def letter_counts(lines: np.ndarray) -> np.ndarray:
    """How often the letters of 32 sorts occur in each line."""
    codes = (np.frombuffer(line.encode("utf-32-le"), "<u4") & 31 for line in lines)
    return np.array([np.bincount(c, minlength=32) for c in codes], np.int32).reshape(-1, 32)


def fingerprints(lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """SimHash fingerprints of whole lines, their numbers of words, and how
    many words of each of ``SORTS`` sorts they have."""
    portions = np.array_split(lines, sum(map(len, lines)) // BATCH_CHARS + 1)
    texts = [Text(part) for part in portions if len(part)]
    sizes = np.concatenate([t.sizes for t in texts])
    sorts = np.concatenate([t.words for t in texts]) % np.uint64(SORTS)
    words = np.zeros(len(lines) * SORTS, np.min_scalar_type(sizes.max()))  # most lines are short: a byte for each sort
    np.add.at(words, np.repeat(np.arange(len(lines)), sizes) * SORTS + sorts.astype(np.int64), words.dtype.type(1))
    return np.concatenate([majority_bits(t.words, t.sizes) for t in texts]), sizes, words.reshape(-1, SORTS)


def near_rewrite(a: list[str], b: list[str], most: int) -> bool:
    """Whether words can be turned into others by at most ``most`` edits of
    letters in the plainest way: where they differ, up to six words on
    either side are written anew.  If not, there may still be a shorter way."""
    i = j = edits = 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            i, j = i + 1, j + 1
            continue
        for old, new in STEPS:  # until the next word is the same again
            if a[i + old : i + old + 1] == b[j + new : j + new + 1]:
                break
        else:
            return False
        edits += max(len(" ".join(a[i : i + old])), len(" ".join(b[j : j + new]))) + (not old or not new)
        if edits > most:
            return False
        i, j = i + old, j + new
    return edits + sum(len(word) + 1 for word in a[i:] + b[j:]) <= most


def alike(x: tuple[list[str], Counter], y: tuple[list[str], Counter], most: int) -> bool | None:
    """Whether two thirds of the longer line's words are in the other, and at
    most ``most`` edits turn one into the other; none if these must be counted.
    Lines are given by their words and how often each occurs."""
    (a, in_a), (b, in_b) = x, y
    if 3 * sum(min(n, in_b[word]) for word, n in in_a.items() if word in in_b) < 2 * max(len(a), len(b)):
        return False
    if len(a) == len(b) and sum(max(len(v), len(w)) for v, w in zip(a, b) if v != w) <= most:
        return True  # even if every word that differs is written anew
    return near_rewrite(a, b, most) or None


def similar_lines(
    groups: np.ndarray, names: np.ndarray, lines: np.ndarray, min_similarity: float, earlier: np.ndarray | None = None
) -> pd.DataFrame:
    """Links (a, b) that connect the lines that are similar enough within each
    group, directly or by others.  Lines that share a number in their rows of
    ``earlier``, 0 aside, are compared elsewhere.

    Groups of about the same size are read together, a portion at a time, so
    that memory does not grow with the number of groups."""
    earlier = np.zeros((len(lines), 0), np.int64) if earlier is None else earlier
    values, place = np.unique(names, return_inverse=True)
    root = np.arange(len(values))
    _, group, size = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.lexsort((np.unique(lines, return_inverse=True)[1], group, size[group]))
    read = np.cumsum([len(line) + SORTS for line in lines[order]])
    first = np.flatnonzero(np.diff(group[order], prepend=-1))  # of each group
    portion = read[first] // PORTION_CHARS
    for part in np.split(order, first[1:][np.diff(portion) > 0]):
        if len(part):
            root = unite_similar(root, place[part], group[part], lines[part], min_similarity, earlier[part])
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})


def unite_similar(
    root: np.ndarray, place: np.ndarray, groups: np.ndarray, lines: np.ndarray, min_similarity: float, earlier: np.ndarray
) -> np.ndarray:
    """``root``, as ``unite`` reads it, after the places of similar lines have
    been united.  Lines of a group follow each other."""
    lengths, counts = np.array([len(line) for line in lines]), letter_counts(lines)
    prints, sizes, words = fingerprints(lines)
    new = np.flatnonzero(np.diff(groups)) + 1
    ends = np.repeat(np.append(new, len(groups)), np.diff([0, *new, len(groups)]))
    # a line meets many others; of a group with very long lines, only some are remembered
    remembered = 2 + 2 * PORTION_CHARS * len(lines) // int(lengths.sum() + 1)
    split = lru_cache(remembered)(lambda i: (parts := lines[i].split(" "), Counter(parts)))
    first, step = np.arange(len(groups)), 1
    waiting = np.zeros((3, 0), np.int64)  # pairs whose edits must be counted, and how many they may be
    while len(first := first[first + step < ends[first]]) or waiting.size:  # those with another line that far on in their group
        if waiting.shape[1] >= WAITING or not len(first):
            a, b, most = waiting[:, root[place[waiting[0]]] != root[place[waiting[1]]]]
            same = all_within_edits(lines[a], lines[b], most)
            root, waiting = unite(root, place[a[same]], place[b[same]]), waiting[:, :0]
        a = first[root[place[first]] != root[place[first + step]]]
        a = a[(sizes[a] <= FEW_WORDS) | (np.bitwise_count(prints[a] ^ prints[a + step]) <= MAX_BITS)]
        # words of the same sort may differ, so this is the most that two lines can share
        shared = np.minimum(words[a], words[a + step]).sum(1)
        a = a[3 * shared >= 2 * np.maximum(sizes[a], sizes[a + step])]
        met = (earlier[a][:, :, None] == earlier[a + step][:, None]) & (earlier[a] != 0)[:, :, None]
        a = a[~met.any((1, 2))]
        most = (np.maximum(lengths[a], lengths[a + step]) * (1 - min_similarity) + 1e-9).astype(np.int64)
        # an edit changes the counts of two sorts of letters by one at most
        near = np.abs(counts[a] - counts[a + step]).sum(1) <= 2 * most
        a, most = a[near], most[near]
        same = np.array([alike(split(i), split(i + step), m) for i, m in zip(a.tolist(), most.tolist())], float)
        unknown = np.isnan(same)
        for i in np.flatnonzero(unknown & (np.maximum(lengths[a], lengths[a + step]) > PAIR_CHARS)):
            same[i], unknown[i] = within_edits(lines[a[i]], lines[a[i] + step], int(most[i])), False
        root = unite(root, place[a[same == 1]], place[a[same == 1] + step])
        waiting = np.hstack([waiting, [a[unknown], a[unknown] + step, most[unknown]]])
        step += 1
    return root


def texts_of(places: DataFrame, docs: DataFrame) -> DataFrame:
    """(name, line) of the lines that stand at ``document`` and ``position``."""
    wanted = places.groupBy("document").agg(F.collect_list(F.struct("name", "position")).alias("places"))
    if places.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    @F.pandas_udf("array<struct<name: long, line: string>>")
    def pick(texts: pd.Series, places: pd.Series) -> pd.Series:
        found = []
        for text, wanted in zip(texts, places):
            lines = text.split("\n")
            found.append([{"name": w["name"], "line": " ".join(lines[w["position"]].lower().split())} for w in wanted])
        return pd.Series(found, dtype=object)

    found = docs.join(wanted, "document").select(F.explode(pick("text", "places")).alias("found"))
    return found.select("found.*").dropDuplicates(["name"])


def near_lines(distinct: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    """Links (a, b) that connect the names of similar lines.

    Lines that share a fingerprint meet.  Where very many share one, they are
    dealt to blocks, and every two blocks meet in a task of their own."""
    keys = F.array_distinct(F.filter(F.array(*KEYS), lambda key: key != 0))
    keyed = distinct.select("name", F.explode(keys).alias("key"))
    members = [F.bit_xor(F.xxhash64("name", F.lit(seed))).alias(f"members{seed}") for seed in range(2)]
    shared = keyed.groupBy("key").agg(F.count("*").alias("lines"), *members).where("lines > 1")
    # where the same lines share several fingerprints, they meet once
    shared = shared.groupBy("lines", "members0", "members1").agg(F.min("key").alias("key")).select("key")
    keyed = cut_lineage(keyed.join(shared, "key"))
    wanted = keyed.groupBy("name").agg(F.collect_list("key").alias("keys"))
    places = cut_lineage(distinct.join(wanted, "name").select("name", "first.document", "first.position"))
    lines = cut_lineage(texts_of(places, docs))

    sized = keyed.join(lines.select("name", F.length("line").alias("chars")), "name")
    blocks = F.ceil(F.greatest(F.count("*") / GROUP_LINES, F.sum("chars") / GROUP_CHARS, F.lit(1))).cast("int")
    sizes = sized.groupBy("key").agg(blocks.alias("blocks"), F.count("*").alias("lines"), F.sum("chars").alias("chars"))
    block = F.pmod(F.xxhash64("name"), "blocks").cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    meeting = (
        keyed.join(sizes.select("key", "blocks"), "key")
        .withColumn("block", block)
        .withColumn("other", F.explode(others))
        .select("name", "key", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"))
        .join(lines.join(wanted, "name"), "name")
        # lines that share several fingerprints are compared where they share the smallest
        .withColumn("earlier", F.filter("keys", lambda key: key < F.col("key")))
        .drop("key", "keys")
    )
    # every line of a crowded group comes once for each of its blocks
    total = sizes.agg(F.sum(F.col("lines") * F.col("blocks")), F.sum(F.col("chars") * F.col("blocks"))).first()
    tasks = 1 + (total[0] or 0) // (4 * GROUP_LINES) + (total[1] or 0) // GROUP_CHARS

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        earlier = np.array([np.pad(keys, (0, len(KEYS) - len(keys))) for keys in part["earlier"]], np.int64)
        return similar_lines(*(part[c].to_numpy() for c in ("meeting", "name", "line")), min_similarity, earlier)

    dealt = meeting.withColumn("task", F.pmod("meeting", F.lit(tasks)))
    return dealt.groupBy("task").applyInPandas(compare, "a long, b long")


def repeated_lines(docs: DataFrame, min_similarity: float) -> DataFrame:
    """(document, position) of every line to remove, from (document, id,
    text); see ``drop_repeated_lines``."""
    marks = F.pandas_udf(line_marks, ", ".join(f"{name} long" for name in ["name", *KEYS]))
    lines = (
        docs.select("document", "id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .withColumn("marks", marks("line"))
        .select("document", "id", "position", "marks.*")
    )
    lines = cut_lineage(lines).where("name <> 0")  # a filter before would mark every line twice
    distinct = lines.groupBy("name").agg(
        F.min(F.struct("id", "document", "position")).alias("first"),
        F.count("*").alias("lines"),
        *[F.min(key).alias(key) for key in KEYS],
    )
    distinct = cut_lineage(distinct)
    groups = connected_components(near_lines(distinct, docs, min_similarity))
    linked = distinct.join(groups, F.col("name") == F.col("node")).select("name", "first", "component")
    kept = linked.groupBy("component").agg(F.min("first").alias("kept"))
    # lines that stand alone lose nothing and need not be looked up
    repeated = (
        linked.join(kept, "component")
        .select("name", "kept")
        .unionByName(distinct.where("lines > 1").join(linked, "name", "left_anti").select("name", F.col("first").alias("kept")))
    )
    return (
        lines.select("name", "document", "position")
        .join(repeated, "name")
        .where("document <> kept.document OR position <> kept.position")
        .select("document", "position")
    )


def drop_repeated_lines(
    docs: DataFrame, min_similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without repeated lines, and ``dropped_lines``, their number.

    Lines are compared in lower case with single spaces.  Lines are linked if
    they are equal, or if at least ``min_similarity`` of the longer one
    remains when the edits between them are counted, two thirds of its words
    are in the other, and they share a run of words: all of the first or the last
    half, or one of a long line's windows.  Words of one letter or sign do not
    count there, unless they are most of a line.  Lines with one longer word
    changed, added or removed share a run, unless that turns this rule round.  Of linked lines the first stays, by document id,
    then position.

    Blank lines always stay.  Null texts stay null; a text all of whose lines
    stand elsewhere becomes empty.  Rows that repeat both id and text are
    treated as one document and keep the same lines.  Other columns stay as
    they are, but one named ``dropped_lines`` is replaced."""
    rows = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(id_col, text_col).alias("document"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
    )
    dropped = repeated_lines(rows.select("document", "id", "text"), min_similarity).distinct()
    dropped = dropped.groupBy("document").agg(F.collect_list("position").alias("dropped"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        def kept(text, positions):
            if text is None:
                return None
            gone = set(positions)
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

        return pd.Series([kept(t, d) for t, d in zip(texts, dropped)], dtype=object)

    some = F.col("dropped").isNotNull()
    left = F.when(some, without(F.when(some, F.col("text")), "dropped")).otherwise(F.col("text"))
    joined = rows.join(dropped, "document", "left").withColumn("left", left)
    others = [c for c in docs.columns if c != "dropped_lines"]
    return joined.select(
        *[F.col("left").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in others],
        F.coalesce(F.size("dropped"), F.lit(0)).alias("dropped_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once each line is kept only once?"""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs)
