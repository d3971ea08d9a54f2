"""Deduplication of multi-line passages.

A passage of several lines repeats exactly if every run of ``min_lines`` neighbouring lines in it
does.  So a window of that many lines slides over every text, line by line, and a line goes if any
window over it stands earlier in the corpus: repeated passages go as a whole, wherever they begin
and whatever surrounds them.  Only lines with a word count: a heading and the blank line behind it are
no passage.  Hashes only choose what to compare; windows count as equal if their bytes are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.tables import free_name, small, text_key
from portolan.session import cut_lineage

MIN_LINES = 2  # shorter passages are left alone


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once a row."""
    return F.get(F.transform(F.array(value), body), 0)


def _worded(lines: Column) -> Column:
    """The lines that are not blank, with their numbers."""
    numbered = F.transform(lines, lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    return F.filter(numbered, lambda x: x["line"].rlike(r"\S"))


def windows(text: Column, size: int = MIN_LINES) -> Column:
    """All runs of ``size`` neighbouring lines with words, in order; none for shorter and null texts."""
    starts = lambda lines: F.when(F.size(lines) >= size, F.sequence(F.lit(0), F.size(lines) - size)).otherwise(F.array().cast("array<int>"))
    joined = lambda lines, i: F.concat_ws("\n", *(F.get(lines, i + k)["line"] for k in range(size)))
    return _let(_worded(_lines(text)), lambda lines: F.transform(starts(lines), lambda i: joined(lines, i)))


def _left(lines: Column, drop: Column, size: int) -> Column:
    """Numbers of the lines outside the windows that begin at ``drop``, an ascending array.

    Blank lines between two lines that go, go with them.
    """
    gone = F.array_distinct(F.flatten(F.transform(drop, lambda start: F.sequence(start, start + size - 1))))

    def covered(worded: Column, gone: Column) -> Column:
        until = lambda n, k: F.when(F.get(gone, k + 1) == n + 1, F.get(worded, n + 1)["i"] - 1).otherwise(F.get(worded, n)["i"])
        return F.flatten(F.transform(gone, lambda n, k: F.sequence(F.get(worded, n)["i"], until(n, k))))

    removed = _let(F.struct(_worded(lines).alias("worded"), gone.alias("gone")), lambda x: covered(x["worded"], x["gone"]))
    return F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)


def drop_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = MIN_LINES) -> DataFrame:
    """Remove from every text the passages of ``min_lines`` or more lines with words that stand earlier in the corpus.

    Earlier means in a row with a smaller id (null first, then by text), or before in the same
    text without overlap.  Blank lines inside a passage do not tell passages apart.  Rows that repeat both id and text
    are one document and are treated alike.  A null text stays null.  Adds the column
    ``removed_lines``, replacing one of that name; other columns and the number of rows do not change.
    """
    docs = docs.drop("removed_lines")
    every = docs.select(text_key(id_col, text_col).alias("key"), F.posexplode(windows(F.col(text_col), min_lines)).alias("n", "passage"))
    often = cut_lineage(every.groupBy(F.xxhash64("passage").alias("hash")).count().filter("count > 1").select("hash"))
    repeated = cut_lineage(every.join(small(often), F.xxhash64("passage") == F.col("hash"), "left_semi"))
    # Written, so that the join can split a very common passage over several tasks.
    first = cut_lineage(repeated.groupBy("passage").agg(F.min(F.struct("key", "n")).alias("first")))
    apart = (F.col("key") != F.col("first.key")) | (F.col("n") >= F.col("first.n") + min_lines)
    later = repeated.join(first, "passage").filter(apart).groupBy("key").agg(F.array_sort(F.collect_set("n")).alias("drop"))
    key, drop, lines, left = free_name(docs, "_key", "_drop", "_lines", "_left")
    later = later.select(F.col("key").alias(key), F.col("drop").alias(drop))
    joined = docs.join(later, text_key(id_col, text_col) == F.col(key), "left")
    some = F.col(drop).isNotNull()
    split = (joined.withColumn(lines, F.when(some, _lines(F.col(text_col))))
             .withColumn(left, F.when(some, _left(F.col(lines), F.col(drop), min_lines))))
    text = F.array_join(F.transform(left, lambda i: F.get(F.col(lines), i)), "\n")
    return split.select(*(docs[c] if c != text_col else F.when(some, text).otherwise(F.col(text_col)).alias(c) for c in docs.columns),
                        F.when(some, F.size(lines) - F.size(left)).otherwise(0).cast("long").alias("removed_lines"))
