"""Removal of text that repeats, byte for byte, what a document with a smaller id has.

A string of 50 bytes counts as repeated wherever it stands.  To bring equal strings together
without moving all text, each is represented by the smallest hash among its 16-byte pieces;
consecutive strings mostly share it.  Only where two documents have a representative in common
are the bytes around it compared: fragments with the same representative meet in one task,
which finds all equal strings among them on a Burrows-Wheeler transform.

Both exchanges ask once for each string and slice of documents, so a passage that a third of
all documents share costs one entry a slice, not one a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.bwt import equal_substrings
from portolan.llm.text import RangeHasher, slices, utf8

LENGTH = 50
PIECE = 16
ASKED_BYTES = 512 << 10  # text whose fragments a task looks for at a time
GROUPS = 64  # parts of a bucket that are compared one after the other
BUCKET_BYTES = 16 << 20  # text whose representatives one task compares
KNOWN = np.int64(-(1 << 63))  # in place of a document that needs no answer
_SEPARATOR = 0xFF  # never a byte of UTF-8


def fragments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Representative hash, document, start and end of each run of strings that share one."""
    n = len(data) - LENGTH + 1
    if n < 1:
        return (np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3)
    at = np.arange(len(data) - PIECE + 1)
    hashes = RangeHasher.of_bytes(data)(at, at + PIECE)
    best = at.astype(np.int32)
    span, pieces = 1, LENGTH - PIECE + 1

    def better(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(hashes[b] < hashes[a], b, a)

    while span * 2 <= pieces:
        best = better(best[:-span], best[span:])
        span *= 2
    best = better(best[: n], best[pieces - span: pieces - span + n])
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = document[:n] == document[LENGTH - 1:]
    head = inside.copy()
    head[1:] &= ~inside[:-1] | (best[1:] != best[:-1]) | (document[1:n] != document[: n - 1])
    starts = np.flatnonzero(head)
    valid = np.flatnonzero(inside)
    last = valid[np.searchsorted(valid, np.append(starts[1:], n)) - 1]
    return hashes[best[starts]], document[starts], starts, last + LENGTH


def _zip(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd").compress(data, asbytes=True)


def _unzip(data: bytes) -> bytes:
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def _packed(rows: dict[str, np.ndarray], by: np.ndarray, label: str) -> Iterator[pa.RecordBatch]:
    """One row for each value of ``by`` with all entries as bytes."""
    order = np.argsort(by, kind="stable")
    keys, first = np.unique(by[order], return_index=True)
    borders = np.append(first, len(by))
    columns = [pa.array(keys.astype(np.int64))]
    for values in rows.values():
        values = values[order]
        columns.append(pa.array([values[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:])], pa.binary()))
    if len(keys):
        yield pa.record_batch(columns, [label, *rows])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _shared_hashes(docs: DataFrame, buckets: int) -> DataFrame:
    """row, hashes: the representatives that a row has in common with another."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column(1), ASKED_BYTES):
                names = batch.column(0).slice(done, len(part)).to_numpy()
                done += len(part)
                found, document, _, _ = fragments(*utf8(part))
                order = np.lexsort((document, found))
                found, document = found[order], document[order]
                other = np.ones(len(found), dtype=bool)
                other[1:] = (found[1:] != found[:-1]) | (document[1:] != document[:-1])
                found, document = found[other], document[other]
                first = np.ones(len(found), dtype=bool)
                first[1:] = found[1:] != found[:-1]
                several = ~first
                several[:-1] |= ~first[1:]
                docs_of = names[document]
                # Shared within the slice: known already, in a bucket below 0.  One entry asks for the rest.
                # 32 bits are enough inside a bucket; a false match only means more to compare.
                short = found.astype(np.uint32)
                known = {"hashes": short[several], "docs": docs_of[several]}
                yield from _packed(known, np.full(several.sum(), -1 - abs(int(names[0])) % (1 << 40)), "bucket")
                asks = {"hashes": short[first], "docs": np.where(several[first], KNOWN, docs_of[first])}
                yield from _packed(asks, (found[first] >> np.uint64(32)) % np.uint64(buckets), "bucket")

    def answer(table: pa.Table) -> pa.Table:
        hashes, names = _joined(table["hashes"], np.uint32), _joined(table["docs"], np.int64)
        if table["bucket"][0].as_py() >= 0:
            order = np.argsort(hashes)
            hashes, names = hashes[order], names[order]
            same = hashes[1:] == hashes[:-1]
            shared = np.zeros(len(hashes), dtype=bool)
            shared[1:] |= same
            shared[:-1] |= same
            shared &= names != KNOWN
            hashes, names = hashes[shared], names[shared]
        return pa.table({"row": names, "hash": hashes.view(np.int32)})

    asked = docs.mapInArrow(ask, "bucket long, hashes binary, docs binary")
    return (asked.groupBy("bucket").applyInArrow(answer, "row long, hash int")
            .groupBy("row").agg(F.collect_list("hash").alias("hashes")))


def _repeated_ranges(docs: DataFrame, buckets: int) -> DataFrame:
    """row, ranges: byte ranges (pairs of int64) that repeat a document with a smaller id."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column(1), ASKED_BYTES):
                names, rows = (batch.column(i).slice(done, len(part)).to_numpy() for i in (0, 3))
                wanted = np.unique(batch.column(2).slice(done, len(part)).flatten().to_numpy()).view(np.uint32)
                done += len(part)
                data, offsets = utf8(part)
                found, document, start, end = fragments(data, offsets)
                keep = np.isin(found.astype(np.uint32), wanted)
                found, document, start, end = found[keep], document[keep], start[keep], end[keep]
                doc, own, at = names[document], rows[document], start - offsets[document]
                content = RangeHasher.of_bytes(data)(start, end)
                order = np.lexsort((at, doc, content))
                lead = np.ones(len(order), dtype=bool)
                lead[1:] = content[order[1:]] != content[order[:-1]]
                leader = order[np.maximum.accumulate(np.where(lead, np.arange(len(order)), 0))]
                # A copy of a fragment of a smaller document in the slice repeats all of it.
                copy = order[doc[order] > doc[leader]]
                ranges = np.stack([at[copy], at[copy] + end[copy] - start[copy]], axis=1)
                for row in _packed({"ranges": ranges}, own[copy], "row"):
                    empty = pa.array([None] * len(row), pa.binary())
                    yield pa.record_batch([pa.array([-1 - abs(int(names[0])) % (1 << 40)] * len(row), pa.int64()), row[0], row[1], empty, empty], ["bucket", "row", "ranges", "entries", "text"])
                # Every other one asks: the smallest document of a fragment, at each of its places.
                asks = order[doc[order] == doc[leader]]
                bucket = ((found[asks] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                asks = asks[np.argsort(bucket, kind="stable")]
                bucket = np.sort(bucket)
                for b, first, last in zip(*np.unique(bucket, return_index=True), np.append(np.flatnonzero(np.diff(bucket)) + 1, len(bucket))):
                    some = asks[first:last]
                    sizes = end[some] - start[some]
                    text = data[np.arange(sizes.sum()) + np.repeat(start[some] - (np.cumsum(sizes) - sizes), sizes)]
                    entries = np.stack([doc[some], at[some], sizes, (found[some] % np.uint64(GROUPS)).astype(np.int64), own[some]], axis=1)
                    yield pa.record_batch([pa.array([int(b)]), pa.array([None], pa.int64()), pa.array([None], pa.binary()),
                                           pa.array([_zip(entries.T.tobytes())], pa.binary()), pa.array([_zip(text.tobytes())], pa.binary())],
                                          ["bucket", "row", "ranges", "entries", "text"])

    def compare(table: pa.Table) -> pa.Table:
        schema = pa.schema([("row", pa.int64()), ("ranges", pa.binary())])
        if table["bucket"][0].as_py() < 0:
            return table.select(["row", "ranges"])
        entries = np.concatenate([np.frombuffer(_unzip(x), np.int64).reshape(5, -1) for x in table["entries"].to_pylist()], axis=1)
        text = np.frombuffer(b"".join(_unzip(x) for x in table["text"].to_pylist()), np.uint8)
        begin = np.cumsum(entries[2]) - entries[2]
        out = []
        for group in np.unique(entries[3]):  # equal strings have one representative, so one group
            some = entries[3] == group
            out += compare_group(*entries[:3, some], entries[4, some], begin[some], text)
        return pa.Table.from_batches(out, schema)

    def compare_group(doc: np.ndarray, at: np.ndarray, size: np.ndarray, own: np.ndarray, begin: np.ndarray, text: np.ndarray) -> list[pa.RecordBatch]:
        within = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        text, begin = text[np.repeat(begin, size) + within], np.cumsum(size) - size  # of this group only
        # Equal fragments are compared once, for the smallest document that has them.
        _, first, kind = np.unique(RangeHasher.of_bytes(text)(begin, begin + size), return_index=True, return_inverse=True)
        least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(least, kind, doc)
        width = size[first]
        place = np.cumsum(width + 1) - width - 1
        line = np.full(int((width + 1).sum()), _SEPARATOR, np.uint8)
        within = np.arange(int(width.sum())) - np.repeat(np.cumsum(width) - width, width)
        line[np.repeat(place, width) + within] = text[np.repeat(begin[first], width) + within]
        classes = equal_substrings(line, LENGTH)
        strings = width - LENGTH + 1
        nth = np.arange(int(strings.sum())) - np.repeat(np.cumsum(strings) - strings, strings)
        classes = classes[np.repeat(place, strings) + nth]
        smallest = np.full(int(classes.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, classes, np.repeat(least, strings))
        owner = smallest[classes]
        # Back to all entries: strings that a smaller document has, as ranges of their document.
        count, base = strings[kind], (np.cumsum(strings) - strings)[kind]
        nth = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        entry = np.repeat(np.arange(len(doc)), count)
        gone = owner[base[entry] + nth] < doc[entry]
        edge = np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))
        edge_entry = np.flatnonzero(np.diff(entry)) + 1
        cut = edge_entry[gone[edge_entry] & gone[edge_entry - 1]]
        heads = np.union1d(np.flatnonzero(edge[:-1] == 1), cut)
        tails = np.union1d(np.flatnonzero(edge[1:] == -1), cut - 1)
        start = at[entry[heads]] + nth[heads]
        ranges = np.stack([start, start + tails - heads + LENGTH], axis=1)
        return list(_packed({"ranges": ranges}, own[entry[heads]], "row"))

    asked = docs.mapInArrow(ask, "bucket long, row long, ranges binary, entries binary, text binary")
    return (asked.groupBy("bucket").applyInArrow(compare, "row long, ranges binary")
            .groupBy("row").agg(F.collect_list("ranges").alias("ranges")))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the bytes of any 50-byte string that a document with a smaller id has too.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the rest as
    bytes, since a cut may fall inside a character.  Strings are judged on the input and never
    cross documents.  Null texts are empty.  A null id counts as the smallest; rows with equal
    ids are one document to each other, so they never remove each other's text.
    """
    # Rows that repeat an id with another text are told apart by a hash of both.
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 62))).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc", "text"))
    total = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    shared = _shared_hashes(rows.filter(F.octet_length("text") >= LENGTH).select("row", "text"), buckets)
    # Both joins deal the same columns by row, so that all texts are shuffled once.
    candidates = rows.join(shared, "row").select("doc", "text", "hashes", "row")
    ranges = _repeated_ranges(candidates, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, text, found in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = np.frombuffer(text.encode(), np.uint8)
                spans = np.frombuffer(b"".join(found or []), np.int64).reshape(-1, 2)
                spans = spans[spans[:, 1] <= len(data)]
                cover = np.zeros(len(data) + 1, np.int64)
                np.add.at(cover, spans[:, 0], 1)
                np.add.at(cover, spans[:, 1], -1)
                gone = np.cumsum(cover[:-1]) > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((None if name == -(1 << 62) else name, len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)] if out else [pa.array([], k) for k in kinds],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(ranges, "row", "left").select("doc", "text", "ranges").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
