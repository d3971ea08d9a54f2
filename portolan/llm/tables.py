"""Reading corpus tables and sizing jobs by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but the six white-space characters of ASCII.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, *wanted: str) -> list[str]:
    """Column names for intermediate results that no column of ``df`` already has."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        names.append(name)
    return names


#: Rows of a few dozen bytes that may be sent to every executor (some 50 MB at most).
BROADCAST_ROWS = 300_000


def small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a stored table for broadcasting if it has few rows; larger ones are shuffled."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


def text_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that repeat an id with another text."""
    return F.struct(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text_col).alias("text"))
