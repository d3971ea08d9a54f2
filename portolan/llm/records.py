"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

File format.  A folder ``data`` holds files ``part-NNNNN...``; read in the order of that number
they list the documents by ascending id.  Each document is one frame::

    uint64 length | uint32 masked checksum of the length | payload | uint32 masked checksum
    of the payload | newline

A payload is one byte with the width of a token id (2 or 4), the document id as int64 (the
smallest int64 stands for null) and the token ids.  Numbers are little-endian.  Checksums are
CRC-32, rotated right by 15 bits plus a constant, so that a checksum of data that itself holds
checksums stays meaningful.  A folder ``index`` (Parquet) gives for each document its file,
byte offset, length, position in the token stream, token count and the CRC-32 of its ids.

Files are written and read by Spark's own sources, so any storage that Spark reaches will do.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from portolan.llm.text import RangeHasher, slices, utf8
from portolan.session import cut_lineage, small_batches

FILE_BYTES = 8 << 20  # text per file; a reader holds one file in memory, several times over
KNOWN_PIECES = 1_000_000  # pieces that a worker remembers
JOINED_PIECES = 1000  # new pieces in one text for the tokenizer
WINDOW_BYTES = 1 << 19  # text that is hashed at a time, also within a long document
NULL_ID = -(1 << 63)
_MASK_DELTA = 0xA282EAD8
_HEAD = struct.Struct("<QI")
_CRC = struct.Struct("<I")

# A space starts a new piece if a byte follows that cannot begin white space.  The byte-level
# pattern never joins such a space to what precedes it, so pieces can be encoded on their own.
_OPENS_PIECE = np.zeros(256, dtype=bool)
_OPENS_PIECE[0x21:0x7F] = True
_OPENS_PIECE[0xC3:0xE1] = True
_OPENS_PIECE[0xE4:] = True


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece only once.

    Encoding costs microseconds a word, and corpora repeat their words.  Pieces are found and
    told apart by 64-bit hashes on the byte array; only new ones reach the tokenizer.  The
    known ones lie in flat arrays: sorted hashes, and where in ``pool`` the ids of each begin.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies spell every byte as one character.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.width[list(vocabulary.values())] = [len(t.encode()) if t in self.special else len(t) for t in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.begins, self.sizes = np.empty(0, np.int32), np.empty(0, np.int32)
        self.pool, self.used = np.empty(1 << 20, np.uint32), 0

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = utf8(texts)
        if not len(data):
            return [np.empty(0, np.uint32)] * len(texts)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[:-2] = (data[:-1] == 0x20) & _OPENS_PIECE[data[1:]]
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        edges = np.searchsorted(bounds, np.append(np.arange(0, len(data), WINDOW_BYTES), len(data)))
        windows = [self._encode(data[bounds[a]: bounds[b]], bounds[a: b + 1] - bounds[a]) for a, b in zip(edges[:-1], edges[1:]) if a < b]
        stream = np.concatenate([ids for ids, _ in windows])
        ends_out = np.cumsum(np.concatenate([counts for _, counts in windows]))
        borders = np.concatenate([[0], ends_out])[np.searchsorted(bounds, offsets)]
        out = [stream[a:b] for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
        whole = data.tobytes()
        for token in self.special:  # such a string is one token wherever it stands
            if token.encode() in whole:
                for i, text in enumerate(texts.to_pylist()):
                    if text and token in text:
                        out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return out

    def _encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces between the bounds, and how many each has."""
        starts, ends = bounds[:-1], bounds[1:]
        keys, first, kind = np.unique(RangeHasher.of_bytes(data)(starts, ends), return_index=True, return_inverse=True)
        self._learn(keys, data.tobytes(), starts[first], ends[first])
        at = np.searchsorted(self.keys, keys)
        begins, counts = self.begins[at][kind], self.sizes[at][kind]
        last = np.cumsum(counts)
        return self.pool[np.arange(last[-1]) + np.repeat(begins - (last - counts), counts)], counts

    def _learn(self, keys: np.ndarray, whole: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode the pieces whose hashes are not yet known."""
        if len(self.keys) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        old = at < len(self.keys)
        new[old] = self.keys[at[old]] != keys[old]
        if not new.any():
            return
        ids, sizes, begins = self._tokens([whole[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
        end = self.used + len(ids)
        if end > len(self.pool):
            self.pool = np.concatenate([self.pool, np.empty(max(end, len(self.pool)), np.uint32)])
        self.pool[self.used: end] = ids
        where = at[new]
        self.begins = np.insert(self.begins, where, self.used + begins)
        self.sizes = np.insert(self.sizes, where, sizes)
        self.keys = np.insert(self.keys, where, keys[new])
        self.used = end

    def _tokens(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in one array; how many each piece has, and where they begin.

        Pieces that open with their own space go to the tokenizer many at a time.  Every token
        stands for a known number of bytes, which tells where the next piece begins.
        """
        opens = np.array([len(p) > 1 and p[0] == 0x20 and bool(_OPENS_PIECE[p[1]]) for p in pieces])
        order = np.argsort(~opens, kind="stable")
        pieces = [pieces[i] for i in order.tolist()]
        joined = int(opens.sum())
        texts = [b"".join(pieces[i: min(i + JOINED_PIECES, joined)]) for i in range(0, joined, JOINED_PIECES)] + pieces[joined:]
        found = self._ids(texts)
        piece_ends = np.cumsum([len(p) for p in pieces])
        token_ends = np.cumsum(self.width[found])
        last = np.searchsorted(token_ends, piece_ends)
        if token_ends[-1] != piece_ends[-1] or (token_ends[last] != piece_ends).any():
            raise ValueError("the tokenizer is not a byte-level one: its tokens do not cover the text")
        sizes, begins = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        begins[order] = np.append(0, last[:-1] + 1)
        sizes[order] = np.diff(last, prepend=-1)
        return found, sizes, begins

    def _ids(self, texts: list[bytes]) -> np.ndarray:
        encoded = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32)


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> PieceEncoder:
    """The encoder of this worker process; later tasks profit from the pieces it knows."""
    return PieceEncoder(path)


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    payload = struct.pack("<Bq", width, NULL_ID if doc_id is None else doc_id) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + _CRC.pack(masked_crc(length)) + payload + _CRC.pack(masked_crc(payload))


def frames(data: bytes) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """Offset, length, document id and token ids of each frame; fails on a damaged file."""
    at = 0
    while at < len(data):
        size, check = _HEAD.unpack_from(data, at)
        if check != masked_crc(data[at: at + 8]):
            raise ValueError(f"damaged record length at byte {at}")
        body = data[at + 12: at + 12 + size]
        if len(body) < size or _CRC.unpack_from(data, at + 12 + size)[0] != masked_crc(body):
            raise ValueError(f"damaged record at byte {at}")
        width, doc_id = struct.unpack_from("<Bq", body)
        ids = np.frombuffer(body, f"<u{width}", offset=9).astype("<u4")
        yield at, size + 17, None if doc_id == NULL_ID else doc_id, ids
        at += size + 17


def write_records(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                  id_col: str = "doc_id", text_col: str = "text", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode every text, append ``end_id`` and write records and index under ``path``.

    Returns the index.  A null text is an empty one and yields the end id alone.  Rows with the
    same id all stay and are ordered by their text; null ids come first.  An empty table gives
    an empty index.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = (rows.repartitionByRange(int(total // file_bytes) + 1, "doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text"), "text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for batch in batches:
            done = 0
            for part in slices(batch.column(1)):
                names = batch.column(0).slice(done, len(part)).to_pylist()
                done += len(part)
                out = [frame(i, np.append(ids, np.uint32(end_id)), width) for i, ids in zip(names, encoder(part))]
                yield pa.record_batch([pa.array(out, pa.binary())], ["value"])

    with small_batches(spark):
        (ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
         .write.option("compression", "none").option("lineSep", "\n").text(f"{path}/data"))
        _index(spark, path).write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").load(f"{path}/data").filter("length > 0")
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))


def _index(spark: SparkSession, path: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = [(at, size, doc, len(ids), zlib.crc32(ids))
                         for at, size, doc, ids in frames(content.as_buffer().to_pybytes())]
                at, size, doc, n, crc = (pa.array(x, pa.int64()) for x in zip(*found))
                before = np.cumsum(n.to_numpy()) - n.to_numpy()
                yield pa.record_batch([pa.array([name] * len(found)), at, size, doc, pa.array(before), n, crc],
                                      ["file", "offset", "length", "doc_id", "before", "n_tokens", "ids_crc32"])

    rows = _files(spark, path).mapInArrow(
        scan, "file string, offset long, length long, doc_id long, before long, n_tokens long, ids_crc32 long")
    rows = cut_lineage(rows.withColumn("part", F.regexp_extract("file", r"part-(\d+)", 1).cast("long")))
    # One row per file, so the running total over files is small.
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    bases = totals.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("base"))
    return (rows.join(bases, "part")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32",
                    "file", "offset", "length"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a record folder: doc_id and the array of token ids, end id included."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(1):
                for _, _, doc, ids in frames(content.as_buffer().to_pybytes()):
                    yield pa.record_batch([pa.array([doc], pa.int64()), pa.array([ids.astype(np.int64)], pa.list_(pa.int64()))],
                                          ["doc_id", "ids"])

    return _files(spark, path).mapInArrow(parse, "doc_id long, ids array<long>")
