"""Jobs that change stored tables: validated inserts and updates, written as new snapshots.

A job never replaces what it reads.  Every table it changes is written whole to a new folder,
next to the rows or changes it refused with their reasons.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.columns import union_all
from portolan.operators import audit, inserts, maintenance, revisions
from portolan.session import cut_lineage, run_id, snapshot_path, write_snapshot
from portolan.sources.tables import read_tables

Db = dict[str, DataFrame]


class Output:
    """Folders for the tables of one run: below ``out_dir``, else new snapshots."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark, self.out_dir, self.run, self.written = spark, out_dir, run_id(), {}

    def write(self, table: str, rows: DataFrame) -> str:
        target = f"{self.out_dir.rstrip('/')}/{table}" if self.out_dir else snapshot_path(self.spark, table, self.run)
        self.written[table] = write_snapshot(rows, target)
        return target

    def release(self) -> DataFrame:
        """Make all tables of the run visible together: the list of them is written last, so after
        a stop halfway readers still find the list of the run before.  Columns: table, path."""
        listed = self.spark.createDataFrame(sorted(self.written.items()), "table string, path string")
        return self.spark.read.parquet(self.write("release", listed.coalesce(1)))


def _store(output: Output, table: str, stored: DataFrame, judged: DataFrame) -> None:
    accepted = judged.filter("accepted").select(*stored.columns)
    output.write(table, stored.unionByName(accepted))
    output.write(f"{table}_rejected", judged.filter("NOT accepted").drop("accepted", "position"))


def append_assignments(spark: SparkSession, db: Db, stored: DataFrame, incoming: DataFrame,
                       out_dir: str | None = None) -> DataFrame:
    """Insert ship assignments in the order of ``position``; write the new table and the refused
    rows; return what became of each row."""
    judged = cut_lineage(inserts.insert_assignments(stored, incoming, db["cruise"], db["ship"], db["captain"]))
    _store(Output(spark, out_dir), "shipincruise", stored, judged)
    return judged


def append_master_data(spark: SparkSession, stored: Db, incoming: Db, refcode: DataFrame, as_of: dt.date | str,
                       placeholder_photo: str, out_dir: str | None = None) -> DataFrame:
    """Insert ports, cruises, clients and ships in the order of ``position``.

    Columns that incoming rows lack are filled with their defaults.  Each table is written
    with its accepted rows, and the refused rows with their reasons.  Returns table, row_key,
    accepted and reason of every incoming row."""
    output, reports = Output(spark, out_dir), []
    for table, (key, _) in inserts.MASTER_TABLES.items():
        if table not in incoming:
            continue
        filled, _ = maintenance.apply_defaults(incoming[table], table, as_of, placeholder_photo)
        judged = cut_lineage(inserts.insert_master_rows(table, stored[table], filled, refcode))
        _store(output, table, stored[table], judged)
        reports.append(judged.select(F.lit(table).alias("table"), F.col(key).cast("long").alias("row_key"), "accepted", "reason"))
    return union_all(reports)


def renumber_stops(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Give stops consecutive ids by cruise and move all bookings along, so that spans take in no
    stops of other cruises.

    Stops, tickets and manifests become visible together.  Bookings with an unknown stop are
    written apart, unchanged.  Returns table, bookingid, the new fromport and toport, and the legs
    before and after."""
    db = read_tables(spark, path, ["portincruise", "ticket", "shipmanifest"])
    output, reports = Output(spark, out_dir), []
    ids = cut_lineage(revisions.renumbered_stops(db["portincruise"]))
    stops = db["portincruise"].join(ids, F.col("numberincruise") == F.col("old"), "left")
    output.write("portincruise", stops.withColumn("numberincruise", F.col("new")).select(*db["portincruise"].columns))
    for table, moved in revisions.moved_bookings(db, ids).items():
        moved, columns = cut_lineage(moved), db[table].columns
        known = moved.filter("new_from IS NOT NULL").withColumns({"fromport": F.col("new_from"), "toport": F.col("new_to")})
        output.write(table, known.select(*columns))
        output.write(f"{table}_quarantine", moved.filter("new_from IS NULL").select(*columns))
        reports.append(moved.select(F.lit(table).alias("table"), F.col(revisions.BOOKINGS[table]).alias("bookingid"), F.col("new_from").alias("fromport"),
                                    F.col("new_to").alias("toport"), "legs_before", F.greatest(F.col("new_to") - F.col("new_from"), F.when(F.col("new_to").isNotNull(), 0)).alias("legs_after")))
    output.release()
    return union_all(reports)


def reassign_captains(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Replace captains without permission where their successor is free; write the new
    assignments and the refused changes; return all changes."""
    db = read_tables(spark, path, ["shipincruise", "captain", "cruise"])
    changes = cut_lineage(revisions.reassign_captains(db["shipincruise"], db["captain"], db["cruise"]))
    done = changes.filter("accepted").select("cruiseid", "shipid", F.col("old_captainid").alias("captainid"), "new_captainid")
    updated = (db["shipincruise"].distinct().join(done, ["cruiseid", "shipid", "captainid"], "left")
               .select("cruiseid", "shipid", F.coalesce("new_captainid", "captainid").alias("captainid")))
    output = Output(spark, out_dir)
    output.write("shipincruise", updated)
    output.write("shipincruise_refused", changes.filter("NOT accepted"))
    return changes


TARIFF_INCREASE = Decimal("7.5")


def revise_tariffs(spark: SparkSession, path: str, percent: Decimal = TARIFF_INCREASE, out_dir: str | None = None) -> DataFrame:
    """Raise port, ship and cabin tariffs; write the tables with accepted changes, visible
    together, and the refused rows; return every tariff with its old and new value."""
    db = read_tables(spark, path, ["port", "ship", "refcode"])
    revised, output = {t: cut_lineage(df) for t, df in revisions.revise_tariffs(db, percent).items()}, Output(spark, out_dir)
    for table, _, codeset, columns in revisions.TARIFFS:
        stored = "refcode" if codeset else table
        kind = dict(db[stored].dtypes)
        values = {c: F.when(F.col("reason").isNull(), F.col(f"new_{c}")).otherwise(F.col(c)).cast(kind[c]) for c in columns}
        rows = revised[table].withColumns(values).select(*db[stored].columns)
        output.write(stored, rows.unionByName(db["refcode"].filter(~F.col("codeset").eqNullSafe(codeset))) if codeset else rows)
        output.write(f"{table}_refused", revised[table].filter("reason IS NOT NULL"))
    output.release()
    return revisions.tariff_changes(revised)


def foreign_key_usage(spark: SparkSession, path: str) -> DataFrame:
    """How many child rows block deleting each parent row or changing its key."""
    return audit.foreign_key_usage(read_tables(spark, path, [
        "refcode", "port", "cargo", "captain", "client", "ship", "cruise", "portincruise", "shipincruise", "ticket", "shipmanifest"]))
