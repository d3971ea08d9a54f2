"""Exactly-once outputs for ``foreachBatch`` streams, without deleting anything.

Each attempt at a micro-batch writes its tables to a fresh folder; when every table of the
attempt is written, one commit row is appended.  Readers take, per batch, the first committed
attempt only.  A retried or replayed micro-batch therefore changes nothing, a half-written
attempt is never read, and the query can be stopped and restarted from its checkpoint at any
point.

The tables of all batches together are the state of the stream.  A commit lists the folders that
hold it, so the next batch finds them in one place.  Whenever enough folders of equally many
batches have gathered, they are merged into one: a row is rewritten a few times in all, and a
batch reads a handful of folders however long the stream has run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MERGED_FOLDERS = 16


class BatchLog:
    """Committed per-batch tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, merged_folders: int = MERGED_FOLDERS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merged_folders = merged_folders

    def _commits(self, batch_id: int | None = None) -> DataFrame | None:
        """The commit rows of one batch or of all."""
        reader = self.spark.read.option("basePath", f"{self.root}/commits")
        try:
            return reader.parquet(f"{self.root}/commits" + ("" if batch_id is None else f"/batch_id={batch_id}"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def committed(self) -> dict[int, str]:
        """``batch_id -> attempt folder`` of the first committed attempt of each batch."""
        commits = self._commits()
        if commits is None:
            return {}
        first = commits.groupBy("batch_id").agg(F.min(F.struct("seq", "attempt")).alias("first"))
        return {r["batch_id"]: r["attempt"] for r in first.select("batch_id", "first.attempt").collect()}

    def _state(self, before: int | None = None) -> list[tuple[int, str]]:
        """Folders that hold all batches (optionally only earlier ones), and how many each holds."""
        last = None if before is None else self._commits(before - 1)
        if last is None:
            last = self._commits()
            if last is not None and before is not None:
                last = last.filter(F.col("batch_id") < before)
        row = None if last is None else last.orderBy(F.desc("batch_id"), "seq", "attempt").select("folders").first()
        return [(f["batches"], f["path"]) for f in row["folders"]] if row else []

    def write(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        """Write one attempt of ``batch_id`` unless the batch is already committed."""
        if self._commits(batch_id) is not None:
            return
        attempt = f"{self.root}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{attempt}/{name}")
        folders = [*self._state(before=batch_id), (1, attempt)]
        while len({size for size, _ in folders[-self.merged_folders:]}) == 1 and len(folders) >= self.merged_folders:
            group = folders[-self.merged_folders:]
            merged = f"{self.root}/merged/{uuid.uuid4().hex}"
            for name in tables:
                self.spark.read.parquet(*[f"{path}/{name}" for _, path in group]).write.mode("errorifexists").parquet(f"{merged}/{name}")
            folders[-self.merged_folders:] = [(sum(size for size, _ in group), merged)]
        listed = F.array(*[F.struct(F.lit(size).alias("batches"), F.lit(path).alias("path")) for size, path in folders])
        (self.spark.range(1).select(F.lit(attempt).alias("attempt"), F.unix_micros(F.current_timestamp()).alias("seq"), listed.alias("folders"))
         .write.mode("append").parquet(f"{self.root}/commits/batch_id={batch_id}"))

    def read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """Union of table ``name`` over the committed batches (optionally only earlier ones)."""
        paths = [f"{path}/{name}" for _, path in self._state(before)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
