"""Quality rules whose cut-offs follow the corpus instead of being fixed.

Every document gets a set of counts.  For each language and source, mergeable quantile
sketches summarise the rates made from them, and a document is dropped if one of its rates
lies far outside what is usual where it comes from.  A source with few documents is judged by
its own sketches too, as others may write in quite another way, but gets wider fences.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from portolan.llm.tables import free_name, small
from portolan.llm.text import IS_SPACE, RangeHasher, mix, owners, per_document, runs, slices, utf8
from portolan.session import cut_lineage

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_echoes"]
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# rate: (expression, least distance between the median and a fence).  The distance keeps a
# uniform source from rejecting documents over differences that do not matter.
RATES: dict[str, tuple[str, float]] = {
    "symbols": ("n_symbols / n_words", 0.1),
    "marks": ("n_marks / n_words", 0.5),
    "capitals": ("n_capitals / word_chars", 0.2),
    "repeated_lines": ("n_dup_lines / n_lines", 0.5),
    "echoes": ("n_echoes / n_words", 0.2),
    "word_length": ("word_chars / n_words", 3.0),
}
REACH = 6.0  # fences lie this many quartile distances from the median
MIN_GROUP = 100  # documents that a language needs in a source for fences as narrow as REACH

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
_MARKS = np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum()])
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _count(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = utf8(texts)
    n = len(texts)
    space = IS_SPACE[data]

    def totals(flags: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(flags)])
        return before[offsets[1:]] - before[offsets[:-1]]

    hasher = RangeHasher.of_bytes(data)
    starts, ends = runs(~space, offsets)
    words_of = owners(starts, offsets)
    n_words = np.bincount(words_of, minlength=n)

    # Lines that hold a word; a copy is a line whose bytes an earlier line of the text has.
    line_starts, line_ends = runs(data != 0x0A, offsets)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    lines_of = owners(line_starts, offsets)
    keys = mix(hasher(line_starts, line_ends) + lines_of.astype(np.uint64))
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True

    # Words equal to the one before.
    words = hasher(starts, ends)
    echoes = np.zeros(len(words), dtype=bool)
    echoes[1:] = (words[1:] == words[:-1]) & (words_of[1:] == words_of[:-1])

    # Words inside any window of eight that occurs twice or more in its text.
    repeated = np.zeros(len(starts), dtype=bool)
    if len(starts) >= REPEAT_WINDOW:
        at = np.arange(len(starts) - REPEAT_WINDOW + 1)
        at = at[words_of[at] == words_of[at + REPEAT_WINDOW - 1]]
        windows = RangeHasher(words)(at, at + REPEAT_WINDOW)
        windows = mix(windows + words_of[at].astype(np.uint64))
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        twice = np.zeros(len(at), dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        cover = np.zeros(len(starts) + 1, np.int64)
        cover[at[twice]] += 1
        cover[at[twice] + REPEAT_WINDOW] -= 1
        repeated = np.cumsum(cover[:-1]) > 0
    return [n_words, totals(_STARTS_CHAR[data] & ~space), totals(_SYMBOLS[data]),
            per_document(~first, lines_of, n), per_document(repeated, words_of, n),
            np.bincount(lines_of, minlength=n), totals(_CAPITALS[data]), totals(_MARKS[data]),
            per_document(echoes, words_of, n)]


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts of words, characters, symbols, lines and repetitions of each text; null has none."""
    parts = [_count(part) for part in slices(texts)] or [[np.empty(0)] * len(COUNTS)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)], names=COUNTS)


def _fences(sketches: DataFrame) -> DataFrame:
    """Lower and upper fence of every rate from a group's sketches, wider the fewer documents it has."""
    wider = F.greatest(F.sqrt(F.lit(MIN_GROUP) / F.col("docs")), F.lit(1.0))
    columns: list[Column] = []
    for rate, (_, least) in RATES.items():
        low, mid, high = (F.kll_sketch_get_quantile_double(rate, F.lit(q)) for q in (0.25, 0.5, 0.75))
        columns.append(F.struct(
            (mid - wider * F.greatest((mid - low) * REACH, F.lit(least))).alias("low"),
            (mid + wider * F.greatest((high - mid) * REACH, F.lit(least))).alias("high")).alias(f"fence_{rate}"))
    return sketches.select("g_lang", "g_source", *columns)


def judge(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Add the column ``quality``: a struct of the counts, ``base_failed`` and ``kept``.

    A text with fewer than 20 words, or with over 30 % of them in repeated passages, fails at
    once and does not shape the sketches.  Null and empty texts have no words and fail.  Null
    languages and sources form groups of their own.  Repeated rows are judged alike; all other
    columns and rows stay as they are.  An existing column ``quality`` is replaced.
    """
    docs = docs.drop("quality")
    lang, source, counts = free_name(docs, "_lang", "_source", "_counts")
    # The sketches and the verdict each count anew, which takes less than storing all texts again.
    # A function that may not be repeated is evaluated once for all columns that use it.
    docs = docs.withColumn(counts, text_counts.asNondeterministic()(F.col(text_col)))
    counted = docs.withColumns({lang: F.coalesce(F.concat(F.lit("="), F.col(lang_col)), F.lit("")),
                                source: F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))})
    c = {name: F.col(f"{counts}.{name}") for name in COUNTS}
    failed = (c["n_words"] < MIN_WORDS) | (c["n_repeat_words"] * 100 > c["n_words"] * MAX_REPEAT_PERCENT)

    flat = counted.filter(~failed).select(F.col(lang).alias("g_lang"), F.col(source).alias("g_source"), *(x.alias(n) for n, x in c.items()))
    by_source = flat.groupBy("g_lang", "g_source").agg(
        F.count("*").alias("docs"), *(F.kll_sketch_agg_double(F.try_divide(*e.split(" / "))).alias(r) for r, (e, _) in RATES.items()))
    # A small source of unusual texts, such as code, is judged by itself too, with wider fences.
    fences = _fences(by_source)

    joined = counted.join(small(cut_lineage(fences)), (F.col(lang) == F.col("g_lang")) & (F.col(source) == F.col("g_source")), "left")
    usual = []
    for rate, (expression, _) in RATES.items():
        top, bottom = expression.split(" / ")
        usual.append(F.try_divide(c[top], c[bottom]).between(F.col(f"fence_{rate}.low"), F.col(f"fence_{rate}.high")))
    kept = ~failed & F.coalesce(reduce(Column.__and__, usual), F.lit(False))
    return joined.select(*(docs[x] for x in docs.columns if x != counts), F.struct(
        *(x.alias(n) for n, x in c.items()), failed.alias("base_failed"), kept.alias("kept")).alias("quality"))
