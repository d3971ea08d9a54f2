"""Session settings and the storage locations jobs write to.

Jobs never overwrite what they read: every written table is a fresh snapshot folder under the
warehouse, and lineage is cut by writing Parquet into the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry; the tests and the timing script use them too.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Rows go to Python workers in batches of about this size.  Spark counts rows first, and thousands
# of long texts or some whole files fill an executor's memory twice, in the JVM and in the worker.
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

WAREHOUSE_CONF = "spark.portolan.warehouse"


def build_session(app: str = "portolan", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the batches that go to Python workers for whatever runs inside the block."""
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_CONF, before)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for written tables: ``spark.portolan.warehouse``, else the SQL warehouse."""
    base = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def run_id() -> str:
    """A unique, time-ordered name for one run's outputs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def snapshot_path(spark: SparkSession, table: str, run: str | None = None) -> str:
    """A new, empty location for one snapshot of ``table``."""
    return f"{warehouse_dir(spark)}/portolan/{table}/snapshot={run or run_id()}"


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   options: dict[str, str] | None = None) -> str:
    """Write ``df`` as Parquet to a fresh path; refuses to replace an existing one."""
    writer = df.write.mode("errorifexists").options(**{"compression": "zstd", **(options or {})})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session may leave it unset;
    a folder under the warehouse is registered then.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all machines share")
        current = f"{warehouse_dir(spark)}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in a new folder under the shared checkpoint
    folder and read it back, so a lost executor does not force recomputation from the
    source and the plan stops growing.  Unlike ``checkpoint()`` of an uncached plan, the
    plan is computed once, and later reads prune columns and push filters down."""
    spark = df.sparkSession
    target = f"{checkpoint_dir(spark)}/cut/{run_id()}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)
