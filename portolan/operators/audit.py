"""Integrity audits over whole tables.

Parquet tables carry no constraints, so the declared ones are held here as data and
checked in bulk.  Every audit returns violations as rows (``table, constraint, row_key``
and friends) instead of failing a write.  ``row_key`` is the row's first column as text;
nested rows use ``shipid|cabinid`` (cabin) and ``manifestid|position`` (manifest rows), and
code-list rows use ``codeset|code``.

Each table is scanned once per audit kind: all of a table's rules are evaluated in one
projection and exploded into violation rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.columns import enum_is, key_text, union_all
from portolan.operators.legs import span_bounds, stop_index
from portolan.sources.schemas import CODESETS
from portolan.sources.tables import acts_of_decommission, cabins, manifest_rows

Db = dict[str, DataFrame]

# Columns that must not be NULL, per logical table.  Code lists use refcode's own names.
NOT_NULL: dict[str, list[str]] = {
    "country": ["code", "name"],
    "cargotype": ["code", "name", "costcoef"],
    "cabintype": ["code", "name", "seats", "transpcost"],
    "decommissionreason": ["code", "name"],
    "port": ["portid", "latitude", "longitude", "portname", "staycost", "unloadcost", "countrycode"],
    "cruise": ["cruiseid", "depdate", "ardate", "distance", "warships"],
    "portincruise": ["numberincruise", "cruiseid", "portid"],
    "captain": ["captainid", "passeries", "pasnumber", "lname", "fname", "patr", "seniority", "permiss"],
    "cargo": ["cargoid", "typeid"],
    "ship": ["shipid", "shipname", "shiptype", "status", "made", "servcost", "shiprank", "cabins"],
    "shipincruise": ["cruiseid", "shipid", "captainid"],
    "client": ["clientid", "passeries", "pasnumber", "lname", "fname", "patr", "photo"],
    "shipmanifest": ["manifestid", "shipid", "clientid", "fromport", "toport", "totalcost", "items"],
    "shipmanifestrow": ["cargoid", "weight"],
    "actofdecommission": ["actid", "decommissiondate", "reasonid"],
    "cabin": ["cabinid", "typeid"],
    "ticket": ["ticketid", "clientid", "fromport", "toport", "shipid", "cabinid", "ticketcost"],
}


def _between(c: str, lo: str, hi: str) -> Column:
    return (F.col(c) >= F.lit(lo).cast("decimal(20,4)")) & (F.col(c) <= F.lit(hi).cast("decimal(20,4)"))


def _positive(c: str) -> Column:
    return F.col(c) > 0


def row_rules() -> list[tuple[str, str, Column]]:
    """The declared row rules: (table, constraint name, predicate).  Only FALSE violates."""
    return [
        ("port", "port_latitude_check", _between("latitude", "-90", "90")),
        ("port", "port_longitude_check", _between("longitude", "-180", "180")),
        ("port", "port_staycost_check", _positive("staycost")),
        ("port", "port_unloadcost_check", _positive("unloadcost")),
        ("cruise", "cruise_check", F.col("ardate") > F.col("depdate")),
        ("cruise", "cruise_distance_check", _positive("distance")),
        ("cruise", "cruise_warships_check", (F.col("warships") >= 0) & (F.col("warships") <= 20)),
        ("captain", "captain_pasnumber_check", F.col("pasnumber").between(100000, 999999)),
        ("captain", "captain_passeries_check", F.col("passeries").between(1000, 9999)),
        ("captain", "captain_seniority_check", F.col("seniority") >= 0),
        ("cargotype", "cargotype_costcoef_check", F.col("costcoef") >= 0),
        ("ship", "ship_servcost_check", _positive("servcost")),
        ("ship", "ship_shiprank_check", enum_is("shiprank", "A", "B", "C")),
        ("ship", "ship_shiptype_check", enum_is("shiptype", "carg", "pass")),
        ("ship", "ship_status_check", enum_is("status", "use", "dec")),
        ("ship", "ship_tonnage_check", _positive("tonnage")),
        ("ship", "ship_transpcost_check", _positive("transpcost")),
        ("client", "client_pasnumber_check1", F.col("pasnumber").between(100000, 999999)),
        ("client", "client_passeries_check", F.col("passeries").between(1000, 9999)),
        ("shipmanifest", "shipmanifest_totalcost_check", _positive("totalcost")),
        ("shipmanifestrow", "shipmanifestrow_weight_check", _positive("weight")),
        ("cabintype", "cabintype_seats_check", (F.col("seats") > 0) & (F.col("seats") < 5)),
        ("cabintype", "cabintype_transpcost_check", _positive("transpcost")),
        ("cabin", "cabin_cabinid_check", F.col("cabinid") > 0),
        ("ticket", "ticket_ticketcost_check", _positive("ticketcost")),
    ]


# Primary keys: (table, constraint, key columns).
PRIMARY_KEYS: list[tuple[str, str, list[str]]] = [
    ("country", "country_pkey", ["code"]),
    ("port", "port_pkey", ["portid"]),
    ("cruise", "cruise_pkey", ["cruiseid"]),
    ("portincruise", "portincruise_pkey", ["numberincruise"]),
    ("captain", "captain_pkey", ["captainid"]),
    ("cargotype", "cargotype_pkey", ["code"]),
    ("cargo", "cargo_pkey", ["cargoid"]),
    ("ship", "ship_pkey", ["shipid"]),
    ("shipincruise", "shipincruise_pkey", ["cruiseid", "shipid"]),
    ("client", "client_pkey", ["clientid"]),
    ("shipmanifest", "shipmanifest_pkey", ["manifestid"]),
    ("decommissionreason", "decommissionreason_pkey", ["code"]),
    ("actofdecommission", "actofdecommission_pkey", ["actid", "shipid"]),
    ("cabintype", "cabintype_pkey", ["code"]),
    ("cabin", "cabin_pkey", ["shipid", "cabinid"]),
    ("ticket", "ticket_pkey", ["ticketid"]),
]

# Alternate keys: (table, constraint, key columns); keys with a NULL part are skipped.
UNIQUE_KEYS: list[tuple[str, str, list[str]]] = [
    ("country", "country_countryname_key", ["name"]),
    ("port", "port_latitude_longitude_key", ["latitude", "longitude"]),
    ("port", "port_portname_key", ["portname"]),
    ("captain", "captain_passeries_pasnumber_key", ["passeries", "pasnumber"]),
    ("cargotype", "cargotype_typename_key", ["name"]),
    ("ship", "ship_shipname_key", ["shipname"]),
    ("shipincruise", "shipincruise_cruiseid_captainid_key", ["cruiseid", "captainid"]),
    ("client", "client_passeries_pasnumber_key", ["passeries", "pasnumber"]),
    ("decommissionreason", "decommissionreason_reasinname_key", ["name"]),
    ("actofdecommission", "actofdecommission_shipid_key", ["shipid"]),
    ("cabintype", "cabintype_typename_key", ["name"]),
]

# Foreign keys: (child, constraint, child columns, parent, parent columns, structural).
# A structural key is the link between a nested row and the row that holds it; it cannot be
# broken, so it is listed but not evaluated.
FOREIGN_KEYS: list[tuple[str, str, list[str], str, list[str], bool]] = [
    ("port", "port_countrycode_fkey", ["countrycode"], "country", ["code"], False),
    ("portincruise", "portincruise_cruiseid_fkey", ["cruiseid"], "cruise", ["cruiseid"], False),
    ("portincruise", "portincruise_portid_fkey", ["portid"], "port", ["portid"], False),
    ("cargo", "cargo_typeid_fkey", ["typeid"], "cargotype", ["code"], False),
    ("ship", "ship_typeid_fkey", ["typeid"], "cargotype", ["code"], False),
    ("shipincruise", "shipincruise_captainid_fkey", ["captainid"], "captain", ["captainid"], False),
    ("shipincruise", "shipincruise_cruiseid_fkey", ["cruiseid"], "cruise", ["cruiseid"], False),
    ("shipincruise", "shipincruise_shipid_fkey", ["shipid"], "ship", ["shipid"], False),
    ("shipmanifest", "shipmanifest_clientid_fkey", ["clientid"], "client", ["clientid"], False),
    ("shipmanifest", "shipmanifest_fromport_fkey", ["fromport"], "portincruise", ["numberincruise"], False),
    ("shipmanifest", "shipmanifest_shipid_fkey", ["shipid"], "ship", ["shipid"], False),
    ("shipmanifest", "shipmanifest_toport_fkey", ["toport"], "portincruise", ["numberincruise"], False),
    ("shipmanifestrow", "shipmanifestrow_cargoid_fkey", ["cargoid"], "cargo", ["cargoid"], False),
    ("shipmanifestrow", "shipmanifestrow_manifestid_fkey", ["manifestid"], "shipmanifest", ["manifestid"], True),
    ("actofdecommission", "actofdecommission_reasonid_fkey", ["reasonid"], "decommissionreason", ["code"], False),
    ("actofdecommission", "actofdecommission_shipid_fkey", ["shipid"], "ship", ["shipid"], True),
    ("cabin", "cabin_shipid_fkey", ["shipid"], "ship", ["shipid"], True),
    ("cabin", "cabin_typeid_fkey", ["typeid"], "cabintype", ["code"], False),
    ("ticket", "ticket_clientid_fkey", ["clientid"], "client", ["clientid"], False),
    ("ticket", "ticket_fromport_fkey", ["fromport"], "portincruise", ["numberincruise"], False),
    ("ticket", "ticket_toport_fkey", ["toport"], "portincruise", ["numberincruise"], False),
    ("ticket", "ticket_shipid_cabinid_fkey", ["shipid", "cabinid"], "cabin", ["shipid", "cabinid"], False),
]


def keyed_tables(db: Db) -> Db:
    """Every logical table with a ``row_key`` column, built from the stored tables.

    Code lists keep refcode's column names (code, name, ...)."""
    out: Db = {}
    if "refcode" in db:
        ref = db["refcode"]
        for codeset in CODESETS:
            out[codeset] = (ref.filter(F.col("codeset") == codeset)
                            .withColumn("row_key", key_text("codeset", "code")))
    simple = {"port": "portid", "cruise": "cruiseid", "portincruise": "numberincruise",
              "captain": "captainid", "cargo": "cargoid", "client": "clientid",
              "shipincruise": "cruiseid", "ticket": "ticketid"}
    for name, first in simple.items():
        if name in db:
            out[name] = db[name].withColumn("row_key", key_text(first))
    if "ship" in db:
        ship = db["ship"]
        out["ship"] = ship.withColumn("row_key", key_text("shipid"))
        out["cabin"] = cabins(ship).withColumn("row_key", key_text("shipid", "cabinid"))
        out["actofdecommission"] = (acts_of_decommission(ship)
                                    .withColumn("row_key", key_text("actid")))
    if "shipmanifest" in db:
        sm = db["shipmanifest"]
        out["shipmanifest"] = sm.withColumn("row_key", key_text("manifestid"))
        out["shipmanifestrow"] = (manifest_rows(sm)
                                  .withColumn("row_key", key_text("manifestid", "position")))
    return out


def _explode_labels(df: DataFrame, table: str, labelled: list[tuple[Column, str]]) -> DataFrame:
    labels = F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in labelled]))
    return (df.select("row_key", F.explode(labels).alias("constraint"))
            .select(F.lit(table).alias("table"), "constraint", "row_key"))


def audit_not_null(db: Db) -> DataFrame:
    """One row per NULL in a required column: ``table, constraint, row_key`` with
    constraint ``not_null:<column>``.  Repeated rows repeat."""
    kt = keyed_tables(db)
    parts = [_explode_labels(kt[t], t, [(F.col(c).isNull(), f"not_null:{c}") for c in cols])
             for t, cols in NOT_NULL.items() if t in kt]
    return union_all(parts)


def audit_checks(db: Db) -> DataFrame:
    """One row per row and declared rule it breaks (FALSE only; NULL passes)."""
    kt = keyed_tables(db)
    by_table: dict[str, list[tuple[Column, str]]] = {}
    for table, name, pred in row_rules():
        by_table.setdefault(table, []).append((~F.coalesce(pred, F.lit(True)), name))
    return union_all([_explode_labels(kt[t], t, rules) for t, rules in by_table.items() if t in kt])


def audit_rows(db: Db) -> DataFrame:
    """Not-null and check violations together: every table is scanned once and all of its
    row rules are evaluated in the same projection."""
    kt = keyed_tables(db)
    rules: dict[str, list[tuple[Column, str]]] = {}
    for t, cols in NOT_NULL.items():
        rules.setdefault(t, []).extend((F.col(c).isNull(), f"not_null:{c}") for c in cols)
    for table, name, pred in row_rules():
        rules.setdefault(table, []).append((~F.coalesce(pred, F.lit(True)), name))
    return union_all([_explode_labels(kt[t], t, r) for t, r in rules.items() if t in kt])


def _duplicates(kt: Db, specs, skip_null: bool) -> DataFrame:
    parts = []
    for table, name, cols in specs:
        if table not in kt:
            continue
        df = kt[table]
        if skip_null:
            df = df.dropna(subset=cols)
        parts.append(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
                     .filter(F.col("copies") > 1)
                     .select(F.lit(table).alias("table"), F.lit(name).alias("constraint"),
                             key_text(*cols).alias("key_value"), "copies"))
    return union_all(parts)


def audit_primary_keys(db: Db) -> DataFrame:
    """Key values held by more than one row, for each primary key; ``copies`` counts the
    rows (exact repeats included)."""
    return _duplicates(keyed_tables(db), PRIMARY_KEYS, skip_null=False)


def audit_unique(db: Db) -> DataFrame:
    """Duplicated alternate-key values; text compares exactly."""
    return _duplicates(keyed_tables(db), UNIQUE_KEYS, skip_null=True)


def audit_foreign_keys(db: Db) -> DataFrame:
    """Child rows whose reference has no parent: ``table, constraint, row_key, missing``.
    A reference with a NULL part is exempt; repeated child rows repeat."""
    kt = keyed_tables(db)
    parts = []
    for child, name, ccols, parent, pcols, structural in FOREIGN_KEYS:
        if structural or child not in kt or parent not in kt:
            continue
        ref = kt[parent].select(*[F.col(p).alias(c) for p, c in zip(pcols, ccols)])
        orphans = kt[child].dropna(subset=ccols).join(ref, ccols, "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table"), F.lit(name).alias("constraint"),
                                    "row_key", key_text(*ccols).alias("missing")))
    return union_all(parts)


# Which foreign keys point at each parent table, and the child column that holds the key.
PARENT_REFERENCES: dict[str, list[tuple[str, str, str]]] = {
    "port": [("portincruise", "portincruise_portid_fkey", "portid")],
    "cruise": [("portincruise", "portincruise_cruiseid_fkey", "cruiseid"),
               ("shipincruise", "shipincruise_cruiseid_fkey", "cruiseid")],
    "client": [("ticket", "ticket_clientid_fkey", "clientid"),
               ("shipmanifest", "shipmanifest_clientid_fkey", "clientid")],
    "ship": [("shipincruise", "shipincruise_shipid_fkey", "shipid"),
             ("ticket", "ticket_shipid_cabinid_fkey", "shipid"),
             ("shipmanifest", "shipmanifest_shipid_fkey", "shipid"),
             ("cabin", "cabin_shipid_fkey", "shipid"),
             ("actofdecommission", "actofdecommission_shipid_fkey", "shipid")],
}


def audit_parent_changes(db: Db, proposals: DataFrame) -> DataFrame:
    """Proposed deletions (``parent_table, parent_key``) that referencing rows block.

    One row per proposal and blocking foreign key with the number of referencing rows
    (repeats included): ``parent_table, parent_key, constraint, children``.
    """
    kt = keyed_tables(db)
    refs = []
    for parent, children in PARENT_REFERENCES.items():
        for child, name, col in children:
            if child in kt:
                refs.append(kt[child].select(F.lit(parent).alias("parent_table"),
                                             F.col(col).cast("long").alias("parent_key"),
                                             F.lit(name).alias("constraint")))
    wanted = proposals.select("parent_table", F.col("parent_key").cast("long")).distinct()
    return (union_all(refs).join(wanted, ["parent_table", "parent_key"], "left_semi")
            .groupBy("parent_table", "parent_key", "constraint")
            .agg(F.count(F.lit(1)).alias("children")))


def _tags(links: list[tuple[str, list[Column]]], is_parent: bool) -> Column:
    """Names of foreign keys with the key as text, without keys that have a NULL part."""
    return F.array(*[F.when(F.forall(F.array(*[p.isNotNull() for p in parts]), lambda given: given),
                            F.struct(F.lit(name).alias("constraint"), key_text(*parts).alias("parent_key"), F.lit(is_parent).alias("is_parent")))
                     for name, parts in links])


def foreign_key_usage(db: Db) -> DataFrame:
    """For every foreign key and value of its parent table: how many child rows hold it, which
    blocks deleting the parent or changing its key.  ``constraint, parent_key, children``.

    Every stored table is read once.  Each row is tagged with all keys that it offers as a parent
    and all that it holds as a child, its nested rows included, and the tags are counted together.
    """
    # Where the rows of a logical table are stored: the table, and the nested column or code list.
    nested = {"cabin": ("ship", "cabins"), "actofdecommission": ("ship", "decommission"), "shipmanifestrow": ("shipmanifest", "items")}
    links: dict[tuple[str, str | None], list[tuple[str, list[str], bool]]] = {}
    for child, name, child_columns, parent, parent_columns, _ in FOREIGN_KEYS:
        for table, columns, is_parent in ((child, child_columns, False), (parent, parent_columns, True)):
            stored, part = nested.get(table, ("refcode", table) if table in CODESETS else (table, None))
            links.setdefault((stored, part), []).append((name, columns, is_parent))

    def tagged(stored: str) -> DataFrame:
        df, tags = db[stored], []
        for (table, part), keys in links.items():
            if table != stored:
                continue
            def of(row: Column | None) -> Column:
                # The key of the row that holds a nested one is not repeated in it.
                pick = lambda c: F.col(c) if row is None or (c in df.columns and c in ("shipid", "manifestid")) else row[c]
                return F.concat(*[_tags([(name, [pick(c) for c in columns])], is_parent) for name, columns, is_parent in keys])
            if table == "refcode":
                tags.append(F.when(F.col("codeset") == part, of(None)))
            elif part is None:
                tags.append(of(None))
            else:
                rows = F.col(part) if part != "decommission" else F.when(F.col(part).isNotNull(), F.array(part))
                tags.append(F.flatten(F.transform(rows, of)))
        empty = F.array().cast("array<struct<constraint:string,parent_key:string,is_parent:boolean>>")
        return df.select(F.explode(F.array_compact(F.concat(*[F.coalesce(t, empty) for t in tags]))).alias("tag")).select("tag.*")

    counted = (union_all([tagged(stored) for stored in dict.fromkeys(table for table, _ in links)])
               .groupBy("constraint", "parent_key")
               .agg(F.bool_or("is_parent").alias("is_parent"), F.count_if(~F.col("is_parent")).alias("children")))
    return counted.filter("is_parent").select("constraint", "parent_key", "children")


def ship_subtype_ok() -> Column:
    """A cargo ship has cargo type, tonnage and freight rate; a passenger ship has none."""
    cargo_cols = [F.col(c).isNotNull() for c in ("typeid", "tonnage", "transpcost")]
    none_cols = [F.col(c).isNull() for c in ("typeid", "tonnage", "transpcost")]
    cargo_ok = enum_is("shiptype", "carg") & cargo_cols[0] & cargo_cols[1] & cargo_cols[2]
    pass_ok = enum_is("shiptype", "pass") & none_cols[0] & none_cols[1] & none_cols[2]
    return F.coalesce(cargo_ok | pass_ok, F.lit(False))


def audit_ship_subtype(ship: DataFrame) -> DataFrame:
    """Ships whose type disagrees with the cargo-only columns, with their stored values."""
    return (ship.filter(~ship_subtype_ok())
            .select("shipid", "shiptype", "typeid", "tonnage", "transpcost"))


def _day(c: str) -> Column:
    return F.unix_date(F.col(c)).cast("long")


def overlapping_pairs(assignments: DataFrame, key: list[str], group: str = "captainid") -> DataFrame:
    """Unordered pairs of rows with the same ``group`` whose closed date ranges meet
    (``b.depdate <= a.ardate`` and ``b.ardate >= a.depdate``).

    The calendar is cut into blocks of 1, 2, 4, ... days.  A range lies in the one or two blocks
    that are just longer than itself, and meets only longer ranges, in the blocks of their size.
    A row therefore takes part a few times for each size that occurs, however long it is, and
    rows far apart never meet.  Columns: ``group``, ``a_<key>``, ``b_<key>`` with ``a`` the
    smaller key.
    """
    lo, hi = F.least(_day("depdate"), _day("ardate")), F.greatest(_day("depdate"), _day("ardate"))
    ranges = (assignments.filter(F.col("depdate").isNotNull() & F.col("ardate").isNotNull())
              .select(group, F.struct(*key).alias("_key"), "depdate", "ardate", lo.alias("_lo"), hi.alias("_hi"))
              .withColumn("_size", F.when(F.col("_lo") == F.col("_hi"), 0).otherwise(F.length(F.bin(F.col("_hi") - F.col("_lo"))))))
    sizes = F.array(*[F.lit(r[0]) for r in ranges.select("_size").distinct().collect()]).cast("array<int>")
    blocks = "transform(sequence(shiftright(_lo, {0}), shiftright(_hi, {0})), b -> struct({0} as size, b as number))"
    named = lambda df, side: df.select(group, "_block", *[F.col(c).alias(f"{side}{c}") for c in ("_key", "depdate", "ardate", "_lo", "_size")])
    longer = named(ranges.withColumn("_block", F.explode(F.expr(blocks.format("_size")))), "a")
    larger = ranges.withColumn("_sizes", F.filter(sizes, lambda size: size >= F.col("_size")))
    shorter = named(larger.withColumn("_block", F.explode(F.expr(f"flatten(transform(_sizes, s -> {blocks.format('s')}))"))), "b")
    pairs = longer.join(shorter, [group, "_block"])
    # Two ranges may share two blocks; the first one counts.  Equally long ones meet from both sides.
    once = ((F.col("_block.number") == F.expr("shiftright(greatest(a_lo, b_lo), _block.size)"))
            & ((F.col("b_size") < F.col("a_size")) | (F.col("a_key") < F.col("b_key"))))
    meets = (F.col("bdepdate") <= F.col("aardate")) & (F.col("bardate") >= F.col("adepdate"))
    return (pairs.filter(once & meets)
            .select(group, F.least("a_key", "b_key").alias("_x"), F.greatest("a_key", "b_key").alias("_y"))
            .select(group, *[F.col(f"_x.{k}").alias(f"a_{k}") for k in key], *[F.col(f"_y.{k}").alias(f"b_{k}") for k in key]))


def _assignments(shipincruise: DataFrame, cruise: DataFrame) -> DataFrame:
    return (shipincruise.select("cruiseid", "shipid", "captainid").distinct()
            .join(cruise.select("cruiseid", "depdate", "ardate"), "cruiseid", "inner"))


def audit_captain_overlaps(shipincruise: DataFrame, cruise: DataFrame) -> DataFrame:
    """Pairs of assignments of one captain to cruises whose closed date ranges meet; two
    ships of one cruise under one captain conflict.  Repeated rows count once.

    Columns: captainid, cruiseid_a, shipid_a, cruiseid_b, shipid_b.
    """
    pairs = overlapping_pairs(_assignments(shipincruise, cruise), ["cruiseid", "shipid"])
    return pairs.select("captainid", F.col("a_cruiseid").alias("cruiseid_a"),
                        F.col("a_shipid").alias("shipid_a"), F.col("b_cruiseid").alias("cruiseid_b"),
                        F.col("b_shipid").alias("shipid_b"))


def audit_all(db: Db) -> DataFrame:
    """Every violation of the row, key, foreign-key, ship-subtype and captain rules in one
    ``table, constraint, row_key`` table."""
    keys = union_all([audit_primary_keys(db), audit_unique(db)]).select(
        "table", "constraint", F.col("key_value").alias("row_key"))
    subtype = audit_ship_subtype(db["ship"]).select(
        F.lit("ship").alias("table"), F.lit("passenger_or_cargo").alias("constraint"),
        key_text("shipid").alias("row_key"))
    pairs = audit_captain_overlaps(db["shipincruise"], db["cruise"])
    involved = (pairs.select("captainid", F.col("cruiseid_a").alias("cruiseid"),
                             F.col("shipid_a").alias("shipid"))
                .unionByName(pairs.select("captainid", F.col("cruiseid_b").alias("cruiseid"),
                                          F.col("shipid_b").alias("shipid")))
                .distinct()
                .select(F.lit("shipincruise").alias("table"),
                        F.lit("captain_in_cruise").alias("constraint"),
                        key_text("cruiseid", "shipid").alias("row_key")))
    return union_all([
        audit_rows(db),
        audit_foreign_keys(db).select("table", "constraint", "row_key"),
        keys, subtype, involved,
    ])


def audit_booking_spans(ticket: DataFrame, shipmanifest: DataFrame,
                        portincruise: DataFrame) -> DataFrame:
    """Stored bookings whose span is empty, names an unknown stop, crosses cruises, or
    includes stops of other cruises (first problem only): ``table, bookingid, problem``."""
    stops_ord = stop_index(portincruise)
    spans = (ticket.select(F.lit("ticket").alias("table"), F.col("ticketid").alias("bookingid"),
                           "fromport", "toport")
             .unionByName(shipmanifest.select(F.lit("shipmanifest").alias("table"),
                                              F.col("manifestid").alias("bookingid"),
                                              "fromport", "toport")))
    b = span_bounds(spans, stops_ord)
    own_legs = F.col("to_position") - F.col("from_position")
    problem = (F.when(F.col("fromport") >= F.col("toport"), "empty_span")
               .when(F.col("from_cruise").isNull() | F.col("to_cruise").isNull(), "unknown_stop")
               .when(F.col("from_cruise") != F.col("to_cruise"), "cross_cruise")
               .when(F.col("legs") > own_legs, "foreign_legs"))
    return (b.select("table", "bookingid", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))
