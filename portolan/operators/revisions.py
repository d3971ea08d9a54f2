"""Validated changes to stored rows: new stop ids, other captains, new tariffs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.columns import union_all
from portolan.operators.audit import NOT_NULL, overlapping_pairs, row_rules, ship_subtype_ok
from portolan.operators.inserts import first_fault, judge_inserts
from portolan.operators.legs import running_totals, span_bounds, stop_index
from portolan.session import cut_lineage

Db = dict[str, DataFrame]

BOOKINGS = {"ticket": "ticketid", "shipmanifest": "manifestid"}


def renumbered_stops(portincruise: DataFrame) -> DataFrame:
    """``old, new`` ids of all stops: consecutive, by cruise and then by old id.

    A stop id that stands in several rows is one stop, of the smallest cruise that has it."""
    stops = portincruise.groupBy("numberincruise").agg(F.min("cruiseid").alias("cruiseid")).filter("numberincruise IS NOT NULL")
    within = F.row_number().over(Window.partitionBy("cruiseid").orderBy("numberincruise"))
    # Cruises are counted first, so only one row a cruise takes part in the running total.
    sizes = stops.groupBy("cruiseid").agg(F.count("*").alias("n"))
    ends = running_totals(sizes, "cruiseid", "n")
    return (stops.withColumn("place", within).join(ends, F.col("cruiseid").eqNullSafe(F.col("v")), "left")
            .select(F.col("numberincruise").alias("old"), (F.coalesce(F.col("total") - F.col("n"), F.lit(0)) + F.col("place")).cast("long").alias("new")))


def moved_bookings(db: Db, ids: DataFrame) -> dict[str, DataFrame]:
    """Tickets and manifests with the new ids of their stops in ``new_from`` and ``new_to`` and
    the legs that they covered before; the new ids are NULL if either stop is unknown."""
    index, moved = stop_index(db["portincruise"]), {}
    for table in BOOKINGS:
        rows = span_bounds(db[table], index).select(*db[table].columns, F.col("legs").alias("legs_before"))
        for column, name in (("fromport", "_from"), ("toport", "_to")):
            rows = rows.join(ids.select(F.col("old").alias(column), F.col("new").alias(name)), column, "left")
        known = F.col("_from").isNotNull() & F.col("_to").isNotNull()
        moved[table] = rows.withColumns({"new_from": F.when(known, F.col("_from")), "new_to": F.when(known, F.col("_to"))}).drop("_from", "_to")
    return moved


def replacement_captains(captain: DataFrame) -> DataFrame:
    """For each captain without permission the next one with it by id, or the first of all:
    ``captainid, successor``."""
    people = captain.select("captainid", "permiss", F.floor(F.col("captainid") / 4096).alias("_block"))
    allowed = F.when(F.col("permiss"), F.col("captainid"))
    later = lambda order: order.rowsBetween(1, Window.unboundedFollowing)
    blocks = people.groupBy("_block").agg(F.min(allowed).alias("_first"))
    blocks = blocks.select("_block", F.min("_first").over(later(Window.orderBy("_block"))).alias("_beyond"), F.min("_first").over(Window.partitionBy()).alias("_least"))
    near = people.withColumn("_near", F.min(allowed).over(later(Window.partitionBy("_block").orderBy("captainid"))))
    return near.filter(~F.col("permiss")).join(blocks, "_block").select("captainid", F.coalesce("_near", "_beyond", "_least").alias("successor"))


def reassign_captains(shipincruise: DataFrame, captain: DataFrame, cruise: DataFrame) -> DataFrame:
    """Replace captains without permission, by increasing cruise and ship.

    The successor must not have another ship on that cruise (``unique``) nor another cruise whose
    dates meet (``captain_overlap``), counting earlier accepted changes.  Successors have
    permission, so nobody who is replaced ever takes over: an accepted change binds time but
    frees none that a later one could use.  Columns: cruiseid, shipid, old_captainid,
    new_captainid, accepted, reason.
    """
    rows = shipincruise.select("cruiseid", "shipid", "captainid").distinct()
    successors = replacement_captains(captain).dropDuplicates(["captainid"])
    joined = cut_lineage(rows.join(successors, "captainid", "left"))
    stored = joined.filter("successor IS NULL").select("cruiseid", "shipid", "captainid")
    changes = (joined.filter("successor IS NOT NULL").withColumn("position", F.struct("cruiseid", "shipid", "captainid"))
               .select("position", "cruiseid", "shipid", F.col("captainid").alias("old_captainid"), F.col("successor").alias("captainid")))
    kept = stored.withColumn("position", F.lit(None).cast(changes.schema["position"].dataType))
    timed = changes.drop("old_captainid").unionByName(kept).join(cruise.select("cruiseid", "depdate", "ardate").dropDuplicates(["cruiseid"]), "cruiseid")
    pairs = overlapping_pairs(timed, ["position", "cruiseid", "shipid"]).filter("a_cruiseid != b_cruiseid")
    both = F.col("a_position").isNotNull() & F.col("b_position").isNotNull()
    rivals = (pairs.filter(F.coalesce("a_position", "b_position").isNotNull())
              .select(F.greatest("a_position", "b_position").alias("position"), F.when(both, F.least("a_position", "b_position")).alias("other")).distinct())
    none = F.lit(None).cast("string")
    judged = judge_inserts(stored, changes, [("unique", ["cruiseid", "captainid"])], none, none, cut_lineage(rivals), "captain_overlap")
    return judged.select("cruiseid", "shipid", "old_captainid", F.col("captainid").alias("new_captainid"), "accepted", "reason")


# Tariffs: (table, key, code list or None, {column: (decimal places, smallest value that does not fit)}).
TARIFFS = [
    ("port", "portid", None, {"staycost": (2, 10_000_000), "unloadcost": (2, 10_000_000)}),
    ("ship", "shipid", None, {"servcost": (2, 10_000_000), "transpcost": (3, 1_000_000)}),
    ("cabintype", "code", "cabintype", {"transpcost": (2, 1_000_000)}),
]


def conform_number(value: Column, places: int, limit: int) -> tuple[Column, Column]:
    """A number at its declared precision, halves rounded away from zero, and whether the
    rounded number is too large to be stored."""
    rounded = F.round(value, places)
    return rounded, F.coalesce(F.abs(rounded) >= limit, F.lit(False))


def revise_tariffs(db: Db, percent: Decimal) -> dict[str, DataFrame]:
    """Raise all tariffs by ``percent``; a row changes as a whole or not at all.

    Returns port, ship and cabintype (the rows of that code list) with the raised values as
    ``new_<column>`` and ``reason``, why the row keeps its tariffs: ``overflow``, ``not_null``,
    ``check`` or ``subtype``; NULL if it changes.  A ship's nested columns are not judged."""
    factor, revised = F.lit(1 + percent / 100), {}
    for table, _, codeset, columns in TARIFFS:
        rows = db["refcode"].filter(F.col("codeset") == codeset) if codeset else db[table]
        numbers = {column: conform_number(F.col(column) * factor, *limits) for column, limits in columns.items()}
        rows = rows.withColumns({f"new_{c}": value for c, (value, _) in numbers.items()} | {f"_over_{c}": over for c, (_, over) in numbers.items()})
        # The rules name the columns as stored, so they are judged with the new values in place.
        changed = rows.withColumns({f"_old_{c}": F.col(c) for c in columns}).withColumns({c: F.col(f"new_{c}") for c in columns})
        some = lambda conditions: F.exists(F.array(*conditions), lambda c: F.coalesce(c, F.lit(False)))
        faults = [("overflow", some([F.col(f"_over_{c}") for c in columns])),
                  ("not_null", some([F.col(c).isNull() for c in NOT_NULL[table] if c != "cabins"])),
                  ("check", some([~rule for name, _, rule in row_rules() if name == table]))]
        if table == "ship":
            faults.append(("subtype", ~ship_subtype_ok()))
        judged = changed.withColumn("reason", first_fault(faults))
        revised[table] = judged.withColumns({c: F.col(f"_old_{c}") for c in columns}).drop(*[f"{p}_{c}" for c in columns for p in ("_old", "_over")])
    return revised


def tariff_changes(revised: dict[str, DataFrame]) -> DataFrame:
    """One row for each tariff that has a value: table, row_key, column, old_value, new_value,
    accepted, reason."""
    wide = lambda c: F.col(c).cast("decimal(12,3)")
    return union_all([
        revised[table].select(F.lit(table).alias("table"), F.col(key).cast("long").alias("row_key"), "reason", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), wide(c).alias("old_value"), wide(f"new_{c}").alias("new_value")) for c in columns])).alias("t"))
        .filter("t.old_value IS NOT NULL").select("table", "row_key", "t.*", F.col("reason").isNull().alias("accepted"), "reason")
        for table, key, _, columns in TARIFFS])
