"""Removal of passages of 50 words that a document with a smaller id has too.

Equal passages have to meet without comparing every document with every other.  Each window of 50
words is therefore represented by the smallest hash among its runs of 12 words; neighbouring
windows mostly share it, and such a stretch of windows is handled as one fragment.  Fragments
that are equal are settled by the smallest document that has them.  Different fragments with one
representative may still have windows in common: they go to the same shard, which indexes them
in compressed form and reads each of them against the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.fm_index import FmIndex
from portolan.llm.tables import small
from portolan.llm.text import IS_SPACE, SLICE_BYTES, RangeHasher, runs, slices, utf8
from portolan.session import cut_lineage

LENGTH = 50
PIECE = 12
FRAGMENT_WINDOWS = 60  # longer stretches, as in very repetitive text, are cut
SHARD_WORDS = 400_000  # words that one task indexes at a time
NO_ID = -(1 << 62)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the number of words in front of each document.

    Works through a few megabytes at a time, so that a very long text needs little more than
    its hashes."""
    data, offsets = utf8(texts)
    found, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and not (IS_SPACE[data[end - 1]] or IS_SPACE[data[end]]):
            # Within a word: end at the last space or document before, or search on behind.
            spaces = np.flatnonzero(IS_SPACE[data[at:end]])
            border = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            back = max(at + int(spaces[-1]) + 1 if len(spaces) else at, border)
            end = back if back > at else min(end + SLICE_BYTES, len(data))
            if back > at:
                break
        inside = offsets[np.searchsorted(offsets, at, "right") - 1: np.searchsorted(offsets, end, "left") + 1]
        first, last = runs(~IS_SPACE[data[at:end]], np.clip(inside - at, 0, end - at))
        found.append(RangeHasher.of_bytes(data[at:end])(first, last))
        starts.append(first + at)
        at = end
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), offsets, "left")


def fragments(words: np.ndarray, borders: np.ndarray) -> dict[str, np.ndarray]:
    """Stretches of windows with one representative: document, start, size in words and hashes."""
    n = len(words) - LENGTH + 1
    if n < 1:
        return {name: np.empty(0, np.int64) for name in ("document", "start", "size", "rep", "content")}
    at = np.arange(len(words) - PIECE + 1)
    hasher = RangeHasher(words)
    least, span, pieces = hasher(at, at + PIECE), 1, LENGTH - PIECE + 1
    while span * 2 <= pieces:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[pieces - span:][:n])
    document = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    inside = document[:n] == document[LENGTH - 1:]
    head = inside.copy()
    head[1:] &= (least[1:] != least[:-1]) | ~inside[:-1] | (document[1:n] != document[:n - 1])
    since = np.arange(n) - np.maximum.accumulate(np.where(head, np.arange(n), 0))
    head |= inside & (since % FRAGMENT_WINDOWS == 0)
    start = np.flatnonzero(head)
    within = np.flatnonzero(inside)
    last = within[np.searchsorted(within, np.append(start[1:], n)) - 1] if len(start) else start
    return dict(document=document[start], start=start - borders[document[start]], size=last - start + LENGTH,
                rep=least[start].view(np.int64), content=hasher(start, last + LENGTH).view(np.int64))


def _find_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in slices(batch.column(2)):
            found = fragments(*word_hashes(part))
            row = pa.array(found["document"] + done)
            done += len(part)
            yield pa.record_batch([batch.column(0).take(row), batch.column(1).take(row),
                                   *(pa.array(found[name]) for name in ("rep", "content")),
                                   *(pa.array(found[name].astype(np.int32)) for name in ("start", "size"))],
                                  ["doc", "body", "rep", "content", "start", "size"])


def _cut_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted fragments, as hashes."""
    for batch in batches:
        done = 0
        for part in slices(batch.column(1)):
            wanted = batch.column(2).slice(done, len(part))
            words, borders = word_hashes(part)
            out = [(batch.column(0)[done + i].as_py(), w["rep"], w["content"], words[borders[i] + w["start"]:][:w["size"]].tobytes())
                   for i, several in enumerate(wanted.to_pylist()) for w in several]
            done += len(part)
            columns = list(zip(*out)) or [()] * 4
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], ["doc", "rep", "content", "words"])


def _stretches(hits: np.ndarray) -> list[tuple[int, int]]:
    """First and last word, exclusive, of each run of repeated windows."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hits.astype(np.int8), [0]])))
    return [(int(a), int(b) + LENGTH - 1) for a, b in zip(edges[::2], edges[1::2])]


_RANGES = "array<struct<start:int,end:int>>"
_GONE = pa.schema([("rep", pa.int64()), ("content", pa.int64()),
                   ("gone", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _search_shard(table: pa.Table) -> pa.Table:
    """Which words of each fragment lie in a window that a smaller document has."""
    rep, content, doc = (table[name].to_numpy() for name in ("rep", "content", "doc"))
    hashes = [np.frombuffer(w, np.uint64) for w in table["words"].to_pylist()]
    sizes = np.array([len(h) for h in hashes])
    _, words = np.unique(np.concatenate(hashes), return_inverse=True)
    index = FmIndex(words, sizes, doc)
    repeated = index.matching_statistics(doc) >= LENGTH
    rows = [(rep[i], content[i], _stretches(repeated[a:b])) for i, (a, b) in enumerate(zip(index.begin, index.end)) if repeated[a:b].any()]
    return pa.Table.from_pylist([dict(rep=int(r), content=int(c), gone=[dict(start=a, end=b) for a, b in g]) for r, c, g in rows], _GONE)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, rep, content, data in zip(*(batch.column(i).to_pylist() for i in range(4))):
            words = np.frombuffer(data, np.uint64)
            at = np.arange(len(words) - LENGTH + 1)
            window = RangeHasher(words)(at, at + LENGTH).view(np.int64)
            same = lambda value: pa.array(np.full(len(at), value))
            yield pa.record_batch([same(doc), same(rep), same(content), pa.array(at.astype(np.int32)), pa.array(window)],
                                  ["doc", "rep", "content", "start", "window"])


def _settle_windows(cut: DataFrame) -> DataFrame:
    """As ``_search_shard``, for representatives with more fragments than one task can index:
    the smallest document of every single window, by an aggregation that has no hot keys."""
    windows = cut_lineage(cut.mapInArrow(_windows, "doc long, rep long, content long, start int, window long"))
    least = windows.groupBy("rep", "window").agg(F.min("doc").alias("least"))
    hits = windows.join(least, ["rep", "window"]).filter("least < doc")
    return (hits.groupBy("rep", "content")
            .agg(F.collect_set(F.struct("start", (F.col("start") + LENGTH).alias("end"))).cast(_RANGES).alias("gone")))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words in the given ranges; the others are joined by one space."""
    for batch in batches:
        rows = []
        for doc, text, gone in zip(*(batch.column(i) for i in range(3))):
            words = text.as_py().encode().split()  # on bytes, exactly the six white-space characters
            total = len(words)
            gone = sorted((g["start"], g["end"]) for g in gone.as_py() or [])
            kept, at = [], 0
            for start, end in gone:
                kept += words[at:start]
                at = max(at, end)
            kept = kept + words[at:] if gone else words
            rows.append((None if doc.as_py() == NO_ID else doc.as_py(), total, total - len(kept), b" ".join(kept).decode()))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                              ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """Texts without the words of any window of 50 words that a document with a smaller id has.

    Returns doc_id, n_words, n_removed and kept, the other words joined by one space.  Words are
    separated by ASCII white space and compared by 64-bit hashes; windows are judged on the input
    and never cross documents.  Null texts are empty.  A null id counts as the smallest; rows
    with equal ids never remove each other's words.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.xxhash64(text_col).alias("body"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = "doc long, body long, rep long, content long, start int, size int"
    found = cut_lineage(rows.filter(F.length("text") >= 2 * LENGTH - 1).mapInArrow(_find_fragments, schema))
    # Only representatives of several documents matter.
    shared = cut_lineage(found.groupBy("rep").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).filter("least < most").select("rep"))
    found = cut_lineage(found.join(small(shared), "rep"))
    place = F.struct("doc", "body", "start")
    distinct = cut_lineage(found.groupBy("rep", "content", "size").agg(F.min(place).alias("place"), F.max("doc").alias("most")))
    groups = distinct.groupBy("rep").agg(F.count("*").alias("n"), F.sum("size").alias("words")).filter("n > 1")
    wanted = cut_lineage(distinct.join(groups, "rep").select("rep", "content", "size", "place.*", "words"))
    total, largest = wanted.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("words"), F.lit(0))).first()

    def cut(some: DataFrame) -> DataFrame:
        by_document = some.groupBy("doc", "body").agg(F.collect_list(F.struct("rep", "content", "start", "size")).alias("wanted"))
        texts = rows.join(by_document, ["doc", "body"]).dropDuplicates(["doc", "body"])
        return texts.select("doc", "text", "wanted").mapInArrow(_cut_fragments, "doc long, rep long, content long, words binary")

    shards = int(total // shard_words) + 1
    gone = (cut(wanted.filter(F.col("words") <= shard_words)).withColumn("shard", F.pmod(F.xxhash64("rep"), F.lit(shards)))
            .groupBy("shard").applyInArrow(_search_shard, f"rep long, content long, gone {_RANGES}"))
    if largest > shard_words:
        gone = gone.unionByName(_settle_windows(cut(wanted.filter(F.col("words") > shard_words))))
    verdicts = (distinct.join(gone, ["rep", "content"], "left").filter("gone IS NOT NULL OR place.doc < most")
                .select("rep", "content", F.col("place.doc").alias("least"), "gone"))
    # A copy of a fragment of a smaller document goes as a whole.
    everything = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    ranges = F.when(F.col("doc") > F.col("least"), everything).otherwise(F.col("gone"))
    removed = (found.join(verdicts, ["rep", "content"]).select("doc", "body", "start", F.explode(ranges).alias("range"))
               .groupBy("doc", "body").agg(F.collect_set(F.struct((F.col("start") + F.col("range.start")).alias("start"),
                                                                  (F.col("start") + F.col("range.end")).alias("end"))).alias("removed")))
    return (rows.join(removed, ["doc", "body"], "left").select("doc", "text", "removed")
            .mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept string"))
