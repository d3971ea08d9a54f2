"""Typed scans of the stored tables and their unpacking into the logical model.

``read_tables`` returns a plain ``dict`` of DataFrames (``db``).  ``logical_tables`` adds the
tables that are stored nested or shared: the four code lists in ``refcode``, a ship's cabins
and decommission act, and a manifest's cargo rows.  Nothing is deduplicated, trimmed or
dropped here; audits report what is wrong and the operators decide how to treat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.session import snapshot_path, run_id, write_snapshot
from portolan.sources.schemas import STORED_SCHEMAS, STORED_TABLES

Db = dict[str, DataFrame]


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference)."""
    return spark.read.schema(STORED_SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, path: str, names: tuple[str, ...] | list[str] | None = None) -> Db:
    """Typed scan of the stored tables found under ``path`` (one ``NAME.parquet`` each)."""
    return {name: read_table(spark, path, name) for name in (names or STORED_TABLES)}


def codelist(refcode: DataFrame, codeset: str) -> DataFrame:
    """The rows of one code list, with the logical table's column names."""
    rows = refcode.filter(F.col("codeset") == codeset)
    if codeset == "country":
        return rows.select(F.col("code").alias("countrycode"), F.col("name").alias("countryname"))
    if codeset == "cargotype":
        return rows.select(F.col("code").alias("typeid"), F.col("name").alias("typename"), "costcoef")
    if codeset == "cabintype":
        return rows.select(F.col("code").alias("typeid"), F.col("name").alias("typename"),
                           "seats", "transpcost")
    if codeset == "decommissionreason":
        return rows.select(F.col("code").alias("reasonid"), F.col("name").alias("reasonname"))
    raise ValueError(f"unknown code list {codeset!r}")


def cabins(ship: DataFrame) -> DataFrame:
    """One row per element of ``ship.cabins``: (shipid, cabinid, typeid)."""
    return (ship.select("shipid", F.explode("cabins").alias("c"))
            .select("shipid", F.col("c.cabinid").alias("cabinid"), F.col("c.typeid").alias("typeid")))


def acts_of_decommission(ship: DataFrame) -> DataFrame:
    """One row per retired ship: (actid, shipid, decommissiondate, reasonid)."""
    return (ship.filter(F.col("decommission").isNotNull())
            .select(F.col("decommission.actid").alias("actid"), "shipid",
                    F.col("decommission.decommissiondate").alias("decommissiondate"),
                    F.col("decommission.reasonid").alias("reasonid")))


def manifest_rows(shipmanifest: DataFrame) -> DataFrame:
    """One row per element of ``shipmanifest.items`` with its 1-based position; repeated
    elements are kept, as the table has no key."""
    return (shipmanifest.select("manifestid", F.posexplode("items").alias("pos", "it"))
            .select("manifestid", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("it.cargoid").alias("cargoid"), F.col("it.weight").alias("weight")))


def logical_tables(db: Db) -> Db:
    """The seventeen logical tables plus ``booking_request``, from the stored ones."""
    out: Db = {}
    if "refcode" in db:
        for codeset in ("country", "cargotype", "cabintype", "decommissionreason"):
            out[codeset] = codelist(db["refcode"], codeset)
    for name in ("port", "cargo", "captain", "client", "cruise", "portincruise",
                 "shipincruise", "ticket", "booking_request"):
        if name in db:
            out[name] = db[name]
    if "ship" in db:
        out["ship"] = db["ship"].drop("cabins", "decommission")
        out["cabin"] = cabins(db["ship"])
        out["actofdecommission"] = acts_of_decommission(db["ship"])
    if "shipmanifest" in db:
        out["shipmanifest"] = db["shipmanifest"].drop("items")
        out["shipmanifestrow"] = manifest_rows(db["shipmanifest"])
    return out


def load_tables(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Typed load: read every stored table, write the eighteen logical tables as new
    Parquet snapshots, and return ``(table, rows)`` counted from what was written."""
    tables = logical_tables(read_tables(spark, path))
    run = run_id()
    counts = []
    for name in sorted(tables):
        target = (f"{out_dir.rstrip('/')}/{name}" if out_dir
                  else snapshot_path(spark, name, run))
        write_snapshot(tables[name], target)
        counts.append(spark.read.parquet(target).groupBy()
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table"), "rows"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result
