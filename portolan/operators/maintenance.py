"""Validated writes: type conformance, defaults, surrogate ids, updates and appends.

Parquet has no constraints, defaults or sequences, so these operators provide them as
DataFrame transformations.  Each returns the rows to write together with a report of what
was rejected or filled; jobs write the results as new snapshots and never rewrite a path
they read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.columns import enum_is, key_text, text_length, union_all
from portolan.operators.audit import ship_subtype_ok
from portolan.operators.legs import dense_ranks

Db = dict[str, DataFrame]

# Declared text limits in characters: (stored table, code list or None, column, limit).
TEXT_LIMITS: list[tuple[str, str | None, str, int]] = [
    ("refcode", "country", "name", 30),
    ("refcode", "cargotype", "name", 50),
    ("refcode", "cabintype", "name", 40),
    ("refcode", "decommissionreason", "name", 200),
    ("port", None, "portname", 200),
    ("captain", None, "lname", 30), ("captain", None, "fname", 30), ("captain", None, "patr", 30),
    ("client", None, "lname", 30), ("client", None, "fname", 30), ("client", None, "patr", 30),
    ("client", None, "photo", 500),
    ("ship", None, "shipname", 30), ("ship", None, "shiptype", 4), ("ship", None, "status", 3),
    ("ship", None, "shiprank", 1),
]

FIRST_COLUMN = {"port": "portid", "captain": "captainid", "client": "clientid", "ship": "shipid"}


def _row_key(table: str) -> F.Column:
    return key_text("codeset", "code") if table == "refcode" else key_text(FIRST_COLUMN[table])


def conform_rows(db: Db) -> tuple[DataFrame, dict[str, tuple[DataFrame, DataFrame]]]:
    """Check text columns against their declared lengths (code points, trailing spaces not
    counted; NULL conforms).  Returns the report ``table, row_key, column, length`` and, per
    table, ``(conforming rows, rejected rows with their reasons)``."""
    reports, split = [], {}
    for table in ("refcode", "port", "captain", "client", "ship"):
        if table not in db:
            continue
        df = db[table]
        checks = []
        for t, codeset, column, limit in TEXT_LIMITS:
            if t != table:
                continue
            applies = F.col("codeset") == codeset if codeset else F.lit(True)
            over = applies & F.coalesce(text_length(column) > limit, F.lit(False))
            checks.append(F.when(over, F.struct(F.lit(column).alias("column"),
                                               text_length(column).cast("int").alias("length"))))
        flagged = df.withColumn("_over", F.array_compact(F.array(*checks)))
        split[table] = (flagged.filter(F.size("_over") == 0).drop("_over"),
                        flagged.filter(F.size("_over") > 0)
                        .withColumn("reasons", F.col("_over")).drop("_over"))
        reports.append(flagged.select(F.lit(table).alias("table"), _row_key(table).alias("row_key"),
                                      F.explode("_over").alias("o"))
                       .select("table", "row_key", F.col("o.column").alias("column"),
                               F.col("o.length").alias("length")))
    return union_all(reports), split


# Declared defaults of omitted columns: table -> column -> (kind, value); "as_of" means the
# date the rows are written, "photo" the configured placeholder picture.
DEFAULTS: dict[str, dict[str, tuple[str, str | None]]] = {
    "cruise": {"warships": ("int", "0")},
    "captain": {"seniority": ("int", "0")},
    "cargotype": {"costcoef": ("decimal(5,2)", "0.00")},
    "ship": {"made": ("date", "as_of"), "servcost": ("decimal(9,2)", "100.00")},
    "client": {"photo": ("string", "photo")},
    "actofdecommission": {"decommissiondate": ("date", "as_of")},
}


def apply_defaults(df: DataFrame, table: str, as_of: dt.date | str,
                   placeholder_photo: str) -> tuple[DataFrame, DataFrame]:
    """Fill the declared defaults of the columns ``df`` omits (an explicit NULL stays NULL).

    Returns the completed rows and a report ``table, row_key, column, value`` of every
    filled cell, the value as text."""
    filled, report = df, []
    key = _row_key(table) if table in FIRST_COLUMN else key_text(df.columns[0])
    for column, (kind, value) in DEFAULTS.get(table, {}).items():
        if column in df.columns:
            continue
        text = str(as_of) if value == "as_of" else placeholder_photo if value == "photo" else value
        filled = filled.withColumn(column, F.lit(text).cast(kind))
        report.append(df.select(F.lit(table).alias("table"), key.alias("row_key"),
                                F.lit(column).alias("column"), F.lit(text).alias("value")))
    if not report:
        report.append(df.select(F.lit(table).alias("table"), key.alias("row_key"),
                                F.lit(None).cast("string").alias("column"),
                                F.lit(None).cast("string").alias("value")).limit(0))
    return filled, union_all(report)


def assign_ids(new_keys: DataFrame, key: str, stored: DataFrame, id_col: str) -> DataFrame:
    """Surrogate ids for new rows: the stored maximum plus the rank of each distinct new key
    (in key order), as a sequence would hand them out.  Columns: ``key``, ``id_col``."""
    top = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    ranks = dense_ranks(new_keys.select(key), key)
    return ranks.select(key, (top + F.col("rank")).cast("long").alias(id_col))


def retire_changes(ship: DataFrame) -> DataFrame:
    """Status changes for ships that carry a decommission act but are not marked retired:
    ``shipid, status`` with the new status ``'dec'``."""
    return (ship.filter(F.col("decommission").isNotNull()
                        & ~F.coalesce(F.rtrim("status") == "dec", F.lit(False)))
            .select("shipid", F.lit("dec").alias("status")))


def ship_checks_ok() -> F.Column:
    """The declared row rules of a ship; NULL operands pass."""
    rules = [F.col("servcost") > 0, enum_is("shiprank", "A", "B", "C"),
             enum_is("shiptype", "carg", "pass"), enum_is("status", "use", "dec"),
             F.col("tonnage") > 0, F.col("transpcost") > 0]
    ok = F.lit(True)
    for rule in rules:
        ok = ok & F.coalesce(rule, F.lit(True))
    return ok


def update_ships(ship: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``changes`` (shipid plus new column values) by key, re-validating each changed
    row against the ship checks, then the subtype rule.  Rejected changes leave the stored
    row as it was.  Returns the new ship table and ``shipid, old_status, accepted, reason``."""
    cols = [c for c in changes.columns if c != "shipid"]
    new = changes.select("shipid", F.lit(True).alias("_changed"), *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = ship.join(new, "shipid", "left").withColumn("_changed", F.coalesce("_changed", F.lit(False)))
    candidate = joined
    for c in cols:
        candidate = candidate.withColumn(f"_old_{c}", F.col(c)).withColumn(
            c, F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    reason = (F.when(~ship_checks_ok(), "check").when(~ship_subtype_ok(), "subtype"))
    judged = candidate.withColumn("_reason", F.when(F.col("_changed"), reason))
    report = judged.filter("_changed").select(
        "shipid", F.col("_old_status").alias("old_status") if "status" in cols else F.col("status"),
        F.col("_reason").isNull().alias("accepted"), F.col("_reason").alias("reason"))
    updated = judged
    for c in cols:
        updated = updated.withColumn(c, F.when(F.col("_reason").isNotNull(), F.col(f"_old_{c}"))
                                     .otherwise(F.col(c)))
    return updated.select(*ship.columns), report
