"""Near duplicates: a Jaccard join on word n-grams through a MinHash LSH forest.

Each tree of the forest sorts the texts by a label of MinHash values, so texts with a common
prefix lie together.  A search would start at full labels and shorten the prefix until enough
of the true partners are met; with one similarity for the whole join, that depth is the same for
all texts and follows from the number of trees and the wanted recall.  Texts that share a prefix
in some tree are gathered into groups, and inside each group every pair is verified exactly, in
blocks.  Copies with the same set of n-grams are handled once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from portolan.llm.components import components
from portolan.llm.tables import free_name, small
from portolan.llm.text import IS_SPACE, RangeHasher, mix, owners, runs, slices, utf8
from portolan.session import cut_lineage

NGRAM = 5
SIMILARITY = 0.8
TREES = 20
LABEL_LENGTH = 8
RECALL = 0.9999
BLOCK_ROWS = 512  # texts on either side of one verification


def prefix_depth(similarity: float, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix at which pairs of this similarity still meet with the wanted chance."""
    for depth in range(LABEL_LENGTH, 1, -1):
        if 1 - (1 - similarity ** depth) ** trees >= recall:
            return depth
    return 1


def _shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams as hashes, by text; a shorter text is one n-gram."""
    data, offsets = utf8(texts)
    starts, ends = runs(~IS_SPACE[data], offsets)
    of = owners(starts, offsets)
    words = RangeHasher.of_bytes(data)(starts, ends)
    count = np.bincount(of, minlength=len(texts))
    first = np.cumsum(count) - count
    at = np.arange(len(words))
    keep = at - first[of] <= np.maximum(count[of] - n, 0)
    at, of = at[keep], of[keep]
    grams = RangeHasher(words)(at, np.minimum(at + n, (first + count)[of]))
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def _signatures(n: int, depth: int):
    """Column function: fingerprint of the n-gram set, and the prefix of every tree as one hash."""
    seeds = mix(np.arange(1, TREES * depth + 1, dtype=np.uint64)) | np.uint64(1)

    @F.arrow_udf(StructType([StructField("id", LongType()), StructField("check", LongType()), StructField("prefixes", ArrayType(LongType()))]))
    def signatures(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            grams, offsets = _shingles(part, n)
            full = np.flatnonzero(np.diff(offsets))
            at = offsets[:-1][full]
            ids, checks = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
            labels = np.zeros((len(full), TREES), np.uint64)
            if len(full):
                ids[full] = mix(np.add.reduceat(mix(grams), at)).view(np.int64)
                checks[full] = np.bitwise_xor.reduceat(mix(grams + np.uint64(7)), at).view(np.int64)
                for k, seed in enumerate(seeds):
                    x = grams * seed
                    least = np.minimum.reduceat(x ^ (x >> np.uint64(32)), at)
                    labels[:, k // depth] = mix(labels[:, k // depth] * np.uint64(31) + least + np.uint64(k))
            lengths = np.zeros(len(part), np.int32)
            lengths[full] = TREES
            borders = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(borders), pa.array(labels.ravel().view(np.int64)))
            missing = pa.array(lengths == 0)
            out.append(pa.StructArray.from_arrays(
                [pa.array(ids, mask=missing.to_numpy(False)), pa.array(checks), lists], names=["id", "check", "prefixes"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct(
            [("id", pa.int64()), ("check", pa.int64()), ("prefixes", pa.list_(pa.int64()))]))

    return signatures


def _ngram_sets(n: int):
    @F.arrow_udf(ArrayType(LongType()))
    def sets(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            grams, offsets = _shingles(part, n)
            out.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(grams.view(np.int64))))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    return sets


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from products of membership matrices."""
    terms, codes = np.unique(np.concatenate(left + right), return_inverse=True)
    split = sum(map(len, left))
    rows = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (left, right)]
    both = (np.bincount(codes[:split], minlength=len(terms)) > 0) & (np.bincount(codes[split:], minlength=len(terms)) > 0)
    dense = np.cumsum(both) - 1
    total = np.zeros((len(left), len(right)), np.float32)
    sides = [(r[both[c]], dense[c[both[c]]]) for r, c in zip(rows, (codes[:split], codes[split:]))]
    for start in range(0, int(both.sum()), 4096):
        blocks = []
        for (r, c), side in zip(sides, (left, right)):
            inside = (c >= start) & (c < start + 4096)
            block = np.zeros((len(side), 4096), np.float32)
            block[r[inside], c[inside] - start] = 1
            blocks.append(block)
        total += blocks[0] @ blocks[1].T
    return total


def _local_roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that the links of one block connect each text with."""
    far = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right[None, :], far).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], far).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _verify(similarity: float):
    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        lists = table["grams"].chunk(0)
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        sets = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        one, two = table["one"][0].as_py(), table["two"][0].as_py()
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        nodes, counts, partners = [], [], []
        # A block may hold more texts than planned; it is then worked off in parts.
        for i in range(0, len(left), BLOCK_ROWS):
            for j in range(i if one == two else 0, len(right), BLOCK_ROWS):
                a, b = left[i: i + BLOCK_ROWS], right[j: j + BLOCK_ROWS]
                common = _common([sets[k] for k in a], [sets[k] for k in b])
                sizes = [np.array([len(sets[k]) for k in x], np.float32) for x in (a, b)]
                linked = common >= similarity * (sizes[0][:, None] + sizes[1][None, :] - common) - 1e-4
                linked &= ids[a][:, None] != ids[b][None, :]
                roots = _local_roots(linked, ids[a], ids[b])
                for x, links, root in ((a, linked, roots[0]), (b, linked.T, roots[1]))[: 1 if one == two and i == j else 2]:
                    some = links.any(axis=1)
                    nodes.append(ids[x[some]])
                    counts.append(links[some].sum(axis=1))
                    partners.append(root[some])
        join = lambda parts: np.concatenate(parts).astype(np.int64) if parts else np.empty(0, np.int64)
        return pa.table({"id": join(nodes), "links": join(counts), "partner": join(partners)})

    return verify


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                           ngram: int = NGRAM) -> DataFrame:
    """Add ``class_id`` and ``n_links`` to every document.

    Two texts are linked if their sets of word n-grams have at least this Jaccard similarity.
    ``class_id`` is the smallest id among all documents that links and copies connect;
    ``n_links`` counts the other distinct n-gram sets that the document's own is linked with.
    A text of fewer words is one n-gram.  Texts without words have no links and stand alone, as
    do null texts.  All rows stay; columns of the two names are replaced.
    """
    docs = docs.drop("class_id", "n_links")
    mark, = free_name(docs, "_mark")
    by_text = _classes_by_text(docs, id_col, text_col, similarity, ngram).select(F.col("text_hash").alias(mark), "class_id", "n_links")
    return (docs.join(by_text, F.xxhash64(text_col) == F.col(mark), "left").drop(mark)
            .withColumn("class_id", F.coalesce("class_id", F.col(id_col).cast("long")))
            .withColumn("n_links", F.coalesce("n_links", F.lit(0))))


def _classes_by_text(docs: DataFrame, id_col: str, text_col: str, similarity: float, ngram: int) -> DataFrame:
    """For each distinct text with words: text_hash, class_id, n_links, and the ``first`` document
    of its class, by id (null last) and text: a struct of no_id, doc and text_hash."""
    signed = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text_hash"),
                         _signatures(ngram, prefix_depth(similarity))(text_col).alias("s")).filter("s.id is not null")
    copies = cut_lineage(signed.select("doc", "text_hash", F.xxhash64("s.id", "s.check").alias("id"), "s.prefixes"))
    # One row per distinct set; all its copies share the prefixes.
    sets = copies.groupBy("id").agg(F.min(F.struct(F.isnull("doc").alias("no_id"), "doc", "text_hash")).alias("first"), F.first("prefixes").alias("prefixes"), F.min("text_hash").alias("text_hash"))
    sets = cut_lineage(sets)
    placed = sets.select("id", F.posexplode("prefixes").alias("tree", "prefix"))
    heads = placed.groupBy("tree", "prefix").agg(F.min("id").alias("head"), F.max("id").alias("other")).filter("head != other")
    met = placed.join(heads, ["tree", "prefix"]).filter("id != head").select(F.col("id").alias("a"), F.col("head").alias("b")).distinct()
    groups = components(met)

    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = cut_lineage(groups.join(sizes, "root").join(sets.select(F.col("id").alias("node"), "text_hash"), "node"))
    texts = (docs.select(F.col(text_col).alias("text")).join(small(members), F.xxhash64("text") == F.col("text_hash"))
             .select("node", "root", "blocks", "text"))
    grams = texts.select("node", "root", "blocks", _ngram_sets(ngram)("text").alias("grams"))
    grams = cut_lineage(grams.dropDuplicates(["node"]))
    paired = (grams.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("root", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block",
                      F.col("node").alias("id"), "grams"))
    verified = cut_lineage(paired.groupBy("root", "one", "two").applyInArrow(_verify(similarity), "id long, links long, partner long"))
    degree = verified.groupBy("id").agg(F.sum("links").alias("n_links"))
    roots = components(verified.select(F.col("id").alias("a"), F.col("partner").alias("b")))
    classes = (sets.select("id", "first").join(roots, F.col("id") == F.col("node"), "left")
               .select("id", "first", F.coalesce("root", "id").alias("root")))
    names = classes.groupBy("root").agg(F.min("first").alias("first"))
    known = (classes.drop("first").join(names, "root").join(degree, "id", "left")
             .select("id", F.col("first.doc").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "first"))
    return copies.select("text_hash", "id").distinct().join(known, "id").select("text_hash", "class_id", "n_links", "first")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                ngram: int = NGRAM) -> DataFrame:
    """Keep one document of every class: the one with the smallest id (null last), then by text.

    Different texts that share an id, or have none, are different documents.  Texts without words
    stand alone and stay.  Rows that repeat both id and text are one document and are kept once.
    """
    mark, first, text = free_name(docs, "_mark", "_first", "_text")
    by_text = _classes_by_text(docs, id_col, text_col, similarity, ngram).select(F.col("text_hash").alias(mark), F.col("first").alias(first))
    chosen = F.col(id_col).cast("long").eqNullSafe(F.col(f"{first}.doc")) & (F.col(text) == F.col(f"{first}.text_hash"))
    return (docs.withColumn(text, F.xxhash64(text_col)).join(by_text, F.col(text) == F.col(mark), "left")
            .filter(F.col(first).isNull() | chosen).dropDuplicates([id_col, text]).select(*docs.columns))
