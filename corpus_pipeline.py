"""From raw documents to token records: rules, near duplicates, benchmark leaks, mix, output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.llm import decontamination, jobs, mixing, near_duplicates, quality_rules, records
from portolan.llm.tables import read_table
from portolan.session import BATCH_BYTES, BATCH_CONF, checkpoint_dir, cut_lineage, run_id


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules.  Stages run when their result is used, so the limit
    on batches stays set for the session."""
    spark.conf.set(BATCH_CONF, str(BATCH_BYTES))
    return quality_rules.judge(docs).filter("quality.kept").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that quote nothing from the benchmark table."""
    return decontamination.clean_documents(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    taken = mixing.mix(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_COPIES)
    return mixing.repeat_documents(docs, taken)


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token records; returns the index of the files."""
    return records.write_records(docs, f"{checkpoint_dir(spark)}/records/{run_id()}", jobs.default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", unleaked_documents),
    ("mixing sources", mixed_sources),
    ("token records", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each on what the one before it kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
