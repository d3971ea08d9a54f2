"""Token records are written and read back in small portions."""

from __future__ import annotations

import pyarrow as pa

from portolan.llm import jobs, records
from portolan.session import BATCH_CONF, small_batches


def test_files_stay_small(spark, tmp_path):
    """A reader holds a whole file, so much text goes to several files."""
    docs = spark.range(30).selectExpr("id as doc_id", "repeat('many words of one text ', 45000) as text")
    index = records.write_records(docs, f"{tmp_path}/r", jobs.default_tokenizer())
    assert index.count() == 30
    assert index.select("file").distinct().count() >= 3


def test_batches_are_limited_by_size(spark):
    """Long rows reach a worker a few at a time, and the session keeps its own limit."""
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows], pa.int64())], ["n"])

    before = spark.conf.get(BATCH_CONF)
    with small_batches(spark):
        rows = spark.range(0, 40, 1, 1).selectExpr("repeat('x', 1000000) as text").mapInArrow(sizes, "n long").collect()
    assert sum(r.n for r in rows) == 40 and max(r.n for r in rows) <= 10
    assert spark.conf.get(BATCH_CONF) == before
