"""Corpus jobs: ``job(spark, folder)`` applies one operator to a whole stored table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import (
    decontamination,
    line_chunks,
    main_text,
    mixing,
    near_duplicates,
    passages,
    personal_data,
    quality_model,
    quality_rules,
    records,
    repeated_text,
)
from portolan.llm.tables import read_table, text_key
from portolan.session import checkpoint_dir, run_id

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_COPIES = 2


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.judge(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "quality.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    taken = mixing.mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")


def token_records(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token records and list them as read back from the files."""
    path = f"{checkpoint_dir(spark)}/records/{run_id()}"
    index = records.write_records(read_table(spark, folder, "documents"), path, tokenizer or default_tokenizer())
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark table."""
    docs = read_table(spark, folder, "documents")
    found = decontamination.contamination(docs, read_table(spark, folder, "benchmark"))
    # Back to one row per document, also where rows repeat.
    rows = docs.groupBy(text_key("doc_id", "text").alias("key"), "doc_id").count()
    items = F.array_join("items", ",")
    return (rows.join(found, "key").withColumn("row", F.explode(F.sequence(F.lit(1), "count")))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers and revealing terms of every document: counts by kind and all places."""
    found = personal_data.detect(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in personal_data.PATTERNS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the multi-line chunks that stand earlier in the corpus."""
    return line_chunks.drop_repeated(read_table(spark, folder, "documents")).select("doc_id", "removed_lines", "text")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality, learnt from the labelled ones.

    Labels of every third document, by checksum of its id, are held out for evaluation.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labelled = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", "quality")
    model = quality_model.train(docs, labelled, label_col="quality")
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    text = main_text.extract("html", main_text.train(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the strings that earlier documents have."""
    found = repeated_text.remove_repeated(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the passages that earlier documents have."""
    found = passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
