"""Validated inserts: which incoming rows are stored, and why the others are not.

Rows are taken in order, and each may block later ones by the keys it holds.  The order is kept
without going through the rows one by one: every row *claims* its keys, and a row is decided as
soon as all earlier rows with one of its claims are.  Each round decides all such rows at once,
so the number of rounds is the length of the longest chain of rows that wait for each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.columns import key_text, text_length, union_all
from portolan.operators.audit import NOT_NULL, UNIQUE_KEYS, overlapping_pairs, row_rules, ship_subtype_ok
from portolan.operators.maintenance import TEXT_LIMITS
from portolan.session import cut_lineage

Db = dict[str, DataFrame]


def settle(claims: DataFrame) -> DataFrame:
    """The ``position`` of every row that gets all it claims (``position, claim``), when rows
    are taken by position and a claim is given once.  A refused row keeps nothing."""
    undecided, accepted = cut_lineage(claims.select("position", "claim")), []
    while True:
        first = undecided.groupBy("claim").agg(F.min("position").alias("first"))
        leads = (undecided.join(first, "claim").groupBy("position")
                 .agg(F.bool_and(F.col("position") == F.col("first")).alias("leads")))
        accepted.append(cut_lineage(leads.filter("leads").select("position")))
        if accepted[-1].isEmpty():
            return union_all(accepted)
        given = undecided.join(accepted[-1], "position", "left_semi").select("claim").distinct()
        decided = undecided.join(given, "claim", "left_semi").select("position").distinct()
        undecided = cut_lineage(undecided.join(decided, "position", "left_anti"))


def first_fault(faults: list[tuple[str, Column]]) -> Column:
    """The name of the first condition that holds, NULL if none does."""
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in faults], F.lit(None).cast("string"))


def judge_inserts(stored: DataFrame, incoming: DataFrame, keys: list[tuple[str, list[str]]],
                  before: Column, after: Column, rivals: DataFrame | None = None,
                  rival_reason: str | None = None) -> DataFrame:
    """``incoming`` (with a unique, orderable ``position``) with ``accepted`` and ``reason``.

    ``keys`` lists alternative keys with the reason for refusing a row whose key a stored or
    earlier accepted row has; a key with a NULL part claims nothing.  ``before`` and ``after`` are
    columns with the reason of faults that count before and after the keys.  ``rivals`` holds
    pairs of rows that exclude each other for other causes: ``position`` and the earlier
    ``other``, NULL for a stored row.
    """
    def claims(df: DataFrame, *more: str) -> DataFrame:
        named = [F.when(F.forall(F.array(*[F.col(c).isNotNull() for c in cols]), lambda given: given),
                        F.struct(F.lit(i).alias("key"), key_text(*cols).alias("value"))) for i, (_, cols) in enumerate(keys)]
        return df.select(*more, F.explode(F.array_compact(F.array(*named).cast("array<struct<key:int,value:string>>"))).alias("claim"))

    judged = cut_lineage(incoming.withColumn("_before", before).withColumn("_after", after))
    wanted = claims(judged, "position")
    held = claims(stored).distinct()
    barred = wanted.join(held, "claim", "left_semi").select("position")
    contest = wanted.select("position", F.to_json("claim").alias("claim"))
    if rivals is not None:
        barred = barred.unionByName(rivals.filter("other IS NULL").select("position"))
        pair = F.to_json(F.struct("other", "position"))
        pairs = rivals.filter("other IS NOT NULL").select("position", "other", pair.alias("claim"))
        contest = contest.unionByName(pairs.select("position", "claim")).unionByName(pairs.select(F.col("other").alias("position"), "claim"))
    able = cut_lineage(judged.filter("_before IS NULL AND _after IS NULL").select("position").join(barred.distinct(), "position", "left_anti"))
    contest = contest.join(able, "position", "left_semi")
    # Only claims of several rows need to be settled.
    several = contest.groupBy("claim").agg(F.count("*").alias("n")).filter("n > 1").select("claim")
    contest = cut_lineage(contest.join(several, "claim", "left_semi"))
    accepted = able.join(contest.select("position").distinct(), "position", "left_anti").unionByName(settle(contest))
    accepted = cut_lineage(accepted)
    # The reason counts from what is stored in the end: the first key that an earlier row has.
    taken = wanted.join(accepted, "position", "left_semi").groupBy("claim").agg(F.min("position").alias("holder"))
    blocked = (wanted.join(held.withColumn("is_held", F.lit(True)), "claim", "left").join(taken, "claim", "left")
               .filter(F.col("is_held") | (F.col("holder") < F.col("position")))
               .groupBy("position").agg(F.min("claim.key").alias("_key")))
    of_key = first_fault([(reason, F.col("_key") == i) for i, (reason, _) in enumerate(keys)])
    out = (judged.join(blocked, "position", "left").join(accepted.withColumn("accepted", F.lit(True)), "position", "left")
           .withColumn("accepted", F.coalesce("accepted", F.lit(False))))
    reason = F.when(~F.col("accepted"), F.coalesce("_before", of_key, "_after", F.lit(rival_reason).cast("string")))
    return out.withColumn("reason", reason).select(*incoming.columns, "accepted", "reason")


def insert_assignments(stored: DataFrame, incoming: DataFrame, cruise: DataFrame, ship: DataFrame,
                       captain: DataFrame) -> DataFrame:
    """Validated insert of ship assignments in the order of ``position``.

    A row is refused, first reason wins, as ``foreign_key`` (unknown cruise, ship or captain),
    ``primary_key`` or ``unique`` ((cruiseid, shipid) or (cruiseid, captainid) of a stored or
    earlier accepted row), or ``captain_overlap`` (the captain has such a row on another cruise
    or ship whose dates meet).  Columns: position, cruiseid, shipid, captainid, accepted, reason.
    """
    rows = incoming.select("position", "cruiseid", "shipid", "captainid")
    for parent, key in ((cruise, "cruiseid"), (ship, "shipid"), (captain, "captainid")):
        rows = rows.join(parent.select(key).distinct().withColumn(f"_{key}", F.lit(True)), key, "left")
    unknown = F.col("_cruiseid").isNull() | F.col("_shipid").isNull() | F.col("_captainid").isNull()
    dates = cruise.select("cruiseid", "depdate", "ardate").dropDuplicates(["cruiseid"])
    kept = stored.select(F.lit(None).cast(rows.schema["position"].dataType).alias("position"), "cruiseid", "shipid", "captainid")
    timed = rows.select("position", "cruiseid", "shipid", "captainid").unionByName(kept).join(dates, "cruiseid")
    pairs = overlapping_pairs(timed, ["position", "cruiseid", "shipid"])
    other_row = ~((F.col("a_cruiseid") == F.col("b_cruiseid")) & (F.col("a_shipid") == F.col("b_shipid")))
    rivals = (pairs.filter(other_row & F.coalesce("a_position", "b_position").isNotNull())
              .select(F.greatest("a_position", "b_position").alias("position"),
                      F.when(F.col("a_position").isNotNull() & F.col("b_position").isNotNull(), F.least("a_position", "b_position")).alias("other")))
    judged = judge_inserts(stored, rows, [("primary_key", ["cruiseid", "shipid"]), ("unique", ["cruiseid", "captainid"])],
                           F.when(unknown, "foreign_key"), F.lit(None).cast("string"), cut_lineage(rivals.distinct()), "captain_overlap")
    return judged.select("position", "cruiseid", "shipid", "captainid", "accepted", "reason")


# Master tables: first column, and the code list that a column refers to.
MASTER_TABLES: dict[str, tuple[str, tuple[str, str] | None]] = {
    "port": ("portid", ("countrycode", "country")),
    "cruise": ("cruiseid", None),
    "client": ("clientid", None),
    "ship": ("shipid", ("typeid", "cargotype")),
}


def insert_master_rows(table: str, stored: DataFrame, incoming: DataFrame, refcode: DataFrame) -> DataFrame:
    """Validated insert of ports, cruises, clients or ships in the order of ``position``.

    A row is refused for the first of: ``length`` (text over its limit), ``not_null``, ``check``,
    ``unique`` (an alternate key of a stored or earlier accepted row), ``foreign_key`` (unknown
    country or cargo type) and ``subtype`` (cargo columns that do not suit the ship's type).  What
    a ship holds in its nested columns is not judged.  Returns the rows with accepted and reason.
    """
    over = [text_length(column) > limit for name, _, column, limit in TEXT_LIMITS if name == table]
    missing = [F.col(column).isNull() for column in NOT_NULL[table] if column != "cabins"]
    broken = [~F.coalesce(rule, F.lit(True)) for name, _, rule in row_rules() if name == table]
    some = lambda conditions: F.exists(F.array(*conditions, F.lit(False)), lambda c: F.coalesce(c, F.lit(False)))
    before = first_fault([("length", some(over)), ("not_null", some(missing)), ("check", some(broken))])
    rows, after = incoming, []
    reference = MASTER_TABLES[table][1]
    if reference:
        column, codeset = reference
        codes = refcode.filter(F.col("codeset") == codeset).select(F.col("code").alias("_code")).distinct()
        rows = rows.join(codes, F.col(column) == F.col("_code"), "left")
        after.append(("foreign_key", F.col(column).isNotNull() & F.col("_code").isNull()))
    if table == "ship":
        after.append(("subtype", ~ship_subtype_ok()))
    keys = [("unique", cols) for name, _, cols in UNIQUE_KEYS if name == table]
    return judge_inserts(stored, rows, keys, before, first_fault(after)).select(*incoming.columns, "accepted", "reason")
