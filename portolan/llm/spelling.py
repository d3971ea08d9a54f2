"""Spelling variants of the words of a corpus: rare words that are one edit from a frequent one.

One inserted, deleted or replaced letter changes the letter counts of a word by at most two in
all.  Words are therefore points in the space of letter counts: a search looks only into boxes of
that space within reach and compares the order of letters for the few words left.  The upper
levels of the k-d tree cut the vocabulary into cells, one task each; the lower levels are built
inside the task.  All levels exist once for each word length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.tables import small
from portolan.session import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST = 6  # code points; shorter words are one edit from too many others
FEWEST = 5  # occurrences
DOMINANCE = 5  # a form stands at least this many times as often as its variant

CELL_WORDS = 20_000  # words of one length that one task holds as a tree
LEAF_WORDS = 32
BLOCK = 1 << 17  # comparisons of letter counts made at once

# Letter counts are kept in unary, so that the difference of two counts is a number of differing
# bits: two bits for each plain letter, and six pairs of bits that the accented ones share.  Counts
# beyond that, and shared bits, make words look closer than they are, never farther.
_SHARED = 6


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, word: every maximal run of Latin letters in the texts, with A-Z in lower case.

    One row an occurrence; a null text has none."""
    runs = docs.select(id_col, F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("word"))
    lowered = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return runs.withColumn("word", F.when(F.lower("word") != F.col("word"), lowered).otherwise(F.col("word")))


def codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_bits(letters: np.ndarray) -> np.ndarray:
    """Letter counts of each row of code points in unary, as one 64-bit number."""
    plain = letters - np.uint32(ord("a"))
    kind = np.where(plain < 26, plain, 26 + letters % _SHARED)
    bits = np.zeros(len(letters), np.uint64)
    for k in np.unique(kind):
        count = (kind == k).sum(axis=1)
        bits |= ((count > 0) + 2 * (count > 1)).astype(np.uint64) << np.uint64(2 * k)
    return bits


class LetterTree:
    """A balanced k-d tree over letter counts; every node knows the least and greatest counts."""

    def __init__(self, bits: np.ndarray):
        self.depth = max(0, int(np.ceil(np.log2(len(bits) / LEAF_WORDS))))
        # Leaves are equally wide; the last places of the table may be empty.
        self.width = -(-len(bits) >> self.depth)
        order = np.arange(len(bits))
        for level in range(self.depth):
            node = self.width << (self.depth - level)
            for a in range(0, len(bits), node):
                part = order[a:a + node]
                one = np.unpackbits(bits[part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                halving = int(np.abs(one.mean(axis=0) - 0.5).argmin())
                order[a:a + node] = part[np.argsort(one[:, halving], kind="stable")]
        empty = (self.width << self.depth) - len(bits)
        self.words = np.append(order, np.full(empty, -1)).reshape(-1, self.width)
        self.bits = bits[self.words]
        used = self.words >= 0
        self.least = [np.bitwise_and.reduce(np.where(used, self.bits, ~np.uint64(0)), axis=1)]
        self.greatest = [np.bitwise_or.reduce(np.where(used, self.bits, np.uint64(0)), axis=1)]
        for _ in range(self.depth):
            self.least.insert(0, self.least[0][::2] & self.least[0][1::2])
            self.greatest.insert(0, self.greatest[0][::2] | self.greatest[0][1::2])

    def within(self, other: LetterTree, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a word here and one in ``other`` whose letter counts differ by ``reach`` at most."""
        here, there = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for level in range(max(self.depth, other.depth) + 1):
            if 0 < level <= self.depth:
                here, there = (2 * here[:, None] + [0, 1]).ravel(), np.repeat(there, 2)
            if 0 < level <= other.depth:
                here, there = np.repeat(here, 2), (2 * there[:, None] + [0, 1]).ravel()
            i, j = min(level, self.depth), min(level, other.depth)
            apart = (self.least[i][here] & ~other.greatest[j][there]) | (other.least[j][there] & ~self.greatest[i][here])
            near = np.bitwise_count(apart) <= reach
            here, there = here[near], there[near]
        step = max(1, BLOCK // (self.width * other.width))
        for i in range(0, len(here), step):
            a, b = here[i:i + step], there[i:i + step]
            close = np.flatnonzero(np.bitwise_count(self.bits[a][:, :, None] ^ other.bits[b][:, None, :]).ravel() <= reach)
            row, y = np.divmod(close, other.width)
            pair, x = np.divmod(row, self.width)
            one, two = self.words[a[pair], x], other.words[b[pair], y]
            used = (one >= 0) & (two >= 0)
            yield one[used], two[used]


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each pair of rows differs by one replaced letter, or one more in the longer row."""
    width, more = short.shape[1], long.shape[1] - short.shape[1]
    head = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, more:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= width if more else head + tail == width - 1


class Words:
    """Distinct words of one length with their counts, prepared for a search."""

    def __init__(self, words: list[str], counts: np.ndarray):
        self.words, self.counts = np.array(words, object), counts
        self.codes = codes(words)
        # The most frequent word comes first, ties in code-point order.
        preferred = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
        self.place = np.empty(len(words), np.int64)
        self.place[preferred] = np.arange(len(words))


def _nearest(asked: Words, who: np.ndarray, others: Words, near: np.ndarray) -> pa.RecordBatch:
    """For each word with near ones: their number and the first of them."""
    order = np.lexsort((others.place[near], who))
    found, first, n_near = np.unique(who[order], return_index=True, return_counts=True)
    best = near[order[first]]
    return pa.record_batch({"word": pa.array(asked.words[found], pa.string()), "n_near": pa.array(n_near, pa.int64()),
                            "best_n": pa.array(others.counts[best], pa.int64()), "best": pa.array(others.words[best], pa.string())})


def _search_cell(table: pa.Table) -> pa.Table:
    """Near words between the tree of one cell and the words that reach into it."""
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])
    length = table["length"][0].as_py()
    words, counts, inside = table["word"].to_pylist(), table["n"].to_numpy(), table["inside"].to_numpy()
    out = []
    pick = lambda chosen: Words([words[i] for i in np.flatnonzero(chosen)], counts[chosen])
    shorter = np.array([len(w) < length for w in words], bool)
    points = pick(inside)
    tree = LetterTree(letter_bits(points.codes)) if inside.any() else None
    for some, reach in ((~shorter, 2), (shorter, 1)):
        if tree is None or not some.any():
            continue
        asked, pairs = pick(some), []
        for who, point in LetterTree(letter_bits(asked.codes)).within(tree, reach):
            true = one_edit(asked.codes[who], points.codes[point])
            pairs.append((who[true], point[true]))
        who, point = (np.concatenate(side) for side in zip(*pairs)) if pairs else (np.empty(0, np.int64),) * 2
        out.append(_nearest(asked, who, points, point))
        if reach == 1:  # the longer words do not search for shorter ones themselves
            out.append(_nearest(points, point, asked, who))
    return pa.Table.from_batches(out, schema)


def _cells(words: DataFrame) -> tuple[dict[int, int], list[str]]:
    """Number of halvings for each word length, and the letters that halve, one a level."""
    sizes = {r.length: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    depth = {length: int(np.ceil(np.log2(max(size / CELL_WORDS, 1)))) for length, size in sizes.items()}
    if not any(depth.values()):
        return depth, []
    has = words.agg(*(F.avg(F.contains("word", F.lit(c)).cast("int")).alias(c) for c in string.ascii_lowercase)).first()
    return depth, sorted(string.ascii_lowercase, key=lambda c: abs(has[c] - 0.5))[:max(depth.values())]


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, best_n, best: words with others one edit away, and the most frequent of those.

    ``words`` has distinct words and their counts ``n``.  Every word lies in one cell and searches
    all cells that one edit may lead to, so each near word is met once.
    """
    depth, halving = _cells(words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for length in (len(word), len(word) + 1):
                    if length not in depth:
                        continue
                    # Each level asks for a letter; an edit can bring one and take one away.
                    held = [word.count(c) for c in halving[:depth[length]]]
                    home = sum(1 << i for i, count in enumerate(held) if count)
                    brought = [0, *(1 << i for i, count in enumerate(held) if count == 0)]
                    taken = [0, *(1 << i for i, count in enumerate(held) if count == 1)] if length == len(word) else [0]
                    rows.extend((length, home ^ a ^ b, word, n, length == len(word) and a == b) for a in brought for b in taken)
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.bool_())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["length", "cell", "word", "n", "inside"])

    dealt = words.select("word", "n").mapInArrow(deal, "length int, cell int, word string, n long, inside boolean")
    found = dealt.groupBy("length", "cell").applyInArrow(_search_cell, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", (-F.col("best.n")).alias("best_n"), F.col("best.word").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: the last word on the way from form to form; each round doubles the steps."""
    ways = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = small(ways).select(F.col("word").alias("via"), F.col("root").alias("beyond"))
        longer = cut_lineage(ways.join(onward, F.col("root") == F.col("via"), "left")
                             .select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        ways = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return ways


def spelling_forms(occurrences: DataFrame, word_col: str = "word") -> DataFrame:
    """Usual form of each word: word, form, root, n, n_near, form_n.

    ``occurrences`` has one row for each time that a word stands in the corpus.  Words of at least
    6 code points and 5 occurrences count.  The form is the most frequent word one edit away (ties:
    the smallest) if it stands at least 5 times as often, else null.  The root is where the
    way from form to form ends, the word itself if it has no form.  Null words are left out;
    an empty table gives an empty one.
    """
    counted = (occurrences.select(F.col(word_col).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
               .filter((F.length("word") >= SHORTEST) & (F.col("n") >= FEWEST)))
    words = cut_lineage(counted)
    judged = words.join(near_words(words), "word", "left")
    usual = F.col("best_n") >= DOMINANCE * F.col("n")
    judged = cut_lineage(judged.select("word", F.when(usual, F.col("best")).alias("form"), "n",
                                       F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best_n")).alias("form_n")))
    roots = _roots(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
