"""Capacity, cargo selection and pricing of bookings, evaluated set-wise.

Every function here judges each request against the **stored** ledger only (a quote); ordered
admission, where accepted requests consume capacity for later ones, lives in
:mod:`portolan.operators.admission` and reuses these pieces.

Capacity is per leg.  A stored booking occupies a leg when it is paid, or when it is a hold
(unpaid) and the new request is paid at least a week before departure; an unpaid request, or
a late payer, sees paid bookings only.  Loads are kept per ``(resource, leg)`` in snapshot
tables, so checking a request is an equi-join on its legs, never a scan of the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.columns import HOLD_GRACE_DAYS, HOLD_RATE, dec, price_in_range, sees_holds
from portolan.operators.legs import StopIndex, expand_legs, span_bounds, stop_index
from portolan.operators.segments import covered_segments, first_leg_of, legs_of, load_profile, next_full, peaks
from portolan.session import cut_lineage
from portolan.sources.tables import cabins, codelist

Db = dict[str, DataFrame]

WEIGHT = "decimal(19,3)"
RUNNING_WEIGHT = "decimal(28,3)"

# Legs of a snapshot mostly count up, so their differences take next to no room.
SNAPSHOT_FORMAT = {"parquet.writer.version": "v2", "parquet.enable.dictionary#leg": "false"}


TICKET_COLUMNS = ["request_seq", "ticketid", "clientid", "fromport", "toport", "shipid", "cabinid",
                  "paymentdate"]
MANIFEST_COLUMNS = ["request_seq", "shipid", "clientid", "fromport", "toport", "paymentdate", "cargo"]


def distinct_requests(booking_request: DataFrame, kind: str) -> DataFrame:
    """One row per ``request_seq`` of the given kind (repeated deliveries are copies).  Stored,
    as every use of them would sort out the copies again.  Few have copies, so grouping before the
    shuffle would only sort every request once more."""
    cols = TICKET_COLUMNS if kind == "ticket" else MANIFEST_COLUMNS
    return cut_lineage(booking_request.filter(F.col("kind") == kind).select(*cols)
                       .repartition("request_seq").dropDuplicates(["request_seq"]))


@dataclass
class Fleet:
    """Lookups shared by capacity and pricing, each keyed for an equi-join."""

    stops: StopIndex        # numbered stops
    cabin_rates: DataFrame  # shipid, cabinid, seats, cabin_rate (NULL: unknown or listed twice)
    ships: DataFrame        # shipid, tonnage, freight_rate, ship_typeid, costcoef
    stop_fees: DataFrame    # numberincruise, fee (unloading cost of the stop's port)
    departures: DataFrame   # cruiseid, depdate


def cabin_rates(ship: DataFrame, refcode: DataFrame) -> DataFrame:
    """Seats and rate of every cabin of known type that its ship lists once."""
    listed = (cabins(ship).groupBy("shipid", "cabinid")
              .agg(F.count(F.lit(1)).alias("_n"), F.first("typeid").alias("typeid")))
    types = codelist(refcode, "cabintype").select("typeid", "seats", F.col("transpcost").alias("cabin_rate"))
    return (listed.filter(F.col("_n") == 1).join(types, "typeid", "inner")
            .select("shipid", "cabinid", "seats", "cabin_rate"))


def fleet(db: Db) -> Fleet:
    """Build the lookups from the stored tables present in ``db``."""
    stops = stop_index(db["portincruise"])
    rates = ships = stop_fees = departures = None
    if "ship" in db and "refcode" in db:
        rates = cabin_rates(db["ship"], db["refcode"])
        cargo_types = codelist(db["refcode"], "cargotype").select(
            F.col("typeid").alias("ship_typeid"), "costcoef")
        ships = (db["ship"].select("shipid", "tonnage", F.col("transpcost").alias("freight_rate"),
                                   F.col("typeid").alias("ship_typeid"))
                 .join(cargo_types, "ship_typeid", "left"))
    if "port" in db:
        stop_fees = (db["portincruise"].select("numberincruise", "portid")
                     .join(db["port"].select("portid", F.col("unloadcost").alias("fee")), "portid", "inner")
                     .select("numberincruise", "fee"))
    if "cruise" in db:
        departures = db["cruise"].select("cruiseid", "depdate")
    return Fleet(stops, rates, ships, stop_fees, departures)


def routed(requests: DataFrame, fl: Fleet, fees: bool = False) -> DataFrame:
    """Add span bounds, the origin cruise's ``departure`` and ``sees_holds``, and with ``fees``
    the unloading fees at both ends."""
    out = span_bounds(requests, fl.stops, departures=fl.departures, fees=fl.stop_fees if fees else None)
    if fl.departures is None:
        out = out.withColumn("departure", F.lit(None).cast("date"))
    return out.withColumn("sees_holds", sees_holds("paymentdate", "departure"))


# ---------------------------------------------------------------- tickets

def paid_and_held(amount: Column) -> dict[str, Column]:
    """An amount as paid or held, by the booking's payment date."""
    paid = F.col("paymentdate").isNotNull()
    return {"paid": F.when(paid, amount).otherwise(0), "held": F.when(~paid, amount).otherwise(0)}


def ticket_capacity_snapshot(ticket: DataFrame, stops: StopIndex, same_cruise: bool = False,
                             spans: DataFrame | None = None) -> DataFrame:
    """Paid and held stored tickets per ``(shipid, cabinid, leg)``.

    For ``spans`` of requests, legs stay together in segments (``seg``, ``lo``, ``hi``) that no
    request and no ticket of the cabin cuts."""
    key = ["shipid", "cabinid"]
    bounded = span_bounds(ticket.select(*key, "fromport", "toport", "paymentdate"), stops)
    if same_cruise:
        return expand_legs(bounded, stops, same_cruise).groupBy(*key, "leg").agg(*[F.sum(n).cast("long").alias(c) for c, n in paid_and_held(F.lit(1)).items()])
    if spans is not None:
        return load_profile(bounded, paid_and_held(F.lit(1)), key, spans).drop("bookings")
    profile = load_profile(bounded, paid_and_held(F.lit(1)), key).filter("bookings > 0")
    return legs_of(profile, stops).select(*key, "leg", F.col("paid").cast("long").alias("paid"), F.col("held").cast("long").alias("held"))


def ticket_rate(fl: Fleet, requests: DataFrame) -> DataFrame:
    """Add ``seats`` and ``rate``: 0.01 for an unpaid request, else the cabin's rate."""
    out = requests.join(fl.cabin_rates, ["shipid", "cabinid"], "left")
    rate = F.when(F.col("paymentdate").isNull(), dec(HOLD_RATE)).otherwise(F.col("cabin_rate"))
    return out.withColumn("rate", rate.cast("decimal(8,2)"))


def ticket_price(rate: Column, legs: Column) -> Column:
    return (rate * legs.cast("decimal(10,0)")).cast("decimal(18,2)")


def cabin_occupancy(fl: Fleet, requests: DataFrame, ticket: DataFrame) -> DataFrame:
    """Visible stored tickets per (request, leg) against the cabin's seats.  What a request sees
    is found per segment of its cabin and only then spread over the legs."""
    key = ["shipid", "cabinid"]
    r = cut_lineage(ticket_rate(fl, routed(requests, fl)).select("request_seq", *key, "lo", "hi", "legs", "sees_holds", "seats").filter("legs > 0"))
    snapshot = cut_lineage(ticket_capacity_snapshot(ticket, fl.stops, spans=r))
    seen = covered_segments(r, snapshot.select(*key, "seg", F.col("lo").alias("p")), key).drop("lo", "hi").join(snapshot, [*key, "seg"])
    visible = F.col("paid") + F.when(F.col("sees_holds"), F.col("held")).otherwise(0)
    known = seen.select("request_seq", "lo", "hi", visible.cast("long").alias("visible"), "seats")
    nowhere = r.filter("shipid IS NULL OR cabinid IS NULL").select("request_seq", "lo", "hi", F.lit(0).cast("long").alias("visible"), "seats")
    return legs_of(known.unionByName(nowhere), fl.stops).select("request_seq", "leg", "visible", "seats")


def price_tickets(fl: Fleet, requests: DataFrame) -> DataFrame:
    """Quote each ticket request: rate times legs, no capacity check."""
    r = ticket_rate(fl, span_bounds(requests, fl.stops))
    return r.select("request_seq", "legs", "rate", ticket_price(F.col("rate"), F.col("legs")).alias("price"))


def quote_tickets(fl: Fleet, requests: DataFrame, ticket: DataFrame, client: DataFrame) -> DataFrame:
    """Judge every ticket request against the stored tickets alone."""
    r = cut_lineage(ticket_rate(fl, routed(requests, fl)))
    full = first_full_ticket_leg(fl, r, ticket)
    stored = ticket.select(F.col("ticketid"), F.lit(True).alias("_stored")).dropDuplicates(["ticketid"])
    known = client.select("clientid", F.lit(True).alias("_client")).dropDuplicates(["clientid"])
    price = ticket_price(F.col("rate"), F.col("legs"))
    q = (r.join(full, "request_seq", "left").join(stored, "ticketid", "left")
         .join(known, "clientid", "left"))
    ok = (F.col("first_full_leg").isNull() & F.col("seats").isNotNull() & F.col("_client").isNotNull()
          & F.col("from_cruise").isNotNull() & F.col("to_cruise").isNotNull()
          & F.col("_stored").isNull() & price_in_range(price))
    return q.select("request_seq", "legs", "first_full_leg", price.alias("price"),
                    F.coalesce(ok, F.lit(False)).alias("would_accept"))


def first_full_ticket_leg(fl: Fleet, rated: DataFrame, ticket: DataFrame) -> DataFrame:
    """Smallest leg of each request where visible stored tickets reach the seats.  Every
    segment of a cabin knows the next full one.  Columns: request_seq, first_full_leg."""
    key = ["shipid", "cabinid"]
    spans = rated.select("request_seq", *key, "lo", "hi", "sees_holds")
    stored = span_bounds(ticket.select(*key, "fromport", "toport", "paymentdate"), fl.stops)
    full = lambda load: next_full(load, F.col("seats"), key)
    profile = (load_profile(stored, paid_and_held(F.lit(1)), key, spans).join(fl.cabin_rates.select(*key, "seats"), key)
               .select(*key, "lo", full(F.col("paid")).alias("_by_paid"), full(F.col("paid") + F.col("held")).alias("_by_all")))
    found = (spans.filter("hi > lo").join(profile, [*key, "lo"])
             .withColumn("first_full_leg", F.when(F.col("sees_holds"), F.col("_by_all")).otherwise(F.col("_by_paid"))).filter("first_full_leg < hi"))
    return first_leg_of(found.select("request_seq", "first_full_leg"), fl.stops, "first_full_leg")


def overbooked_cabin_legs(fl: Fleet, ticket: DataFrame) -> DataFrame:
    """Legs where stored paid tickets already exceed the cabin's seats.  Only the offending
    segments of a cabin are expanded to legs."""
    key = ["shipid", "cabinid"]
    stored = span_bounds(ticket.filter(F.col("paymentdate").isNotNull()).select(*key, "fromport", "toport"), fl.stops)
    over = load_profile(stored, {"paid": F.lit(1)}, key).join(fl.cabin_rates.select(*key, "seats"), key).filter("paid > seats")
    return legs_of(over, fl.stops).select(*key, "leg", F.col("paid").cast("long").alias("paid"), "seats")


def ticket_price_check(fl: Fleet, ticket: DataFrame) -> DataFrame:
    """Stored tickets whose cost differs from the cabin rate times the legs now covered."""
    r = ticket_rate(fl, span_bounds(ticket, fl.stops))
    expected = ticket_price(F.col("rate"), F.col("legs"))
    return (r.select("ticketid", "ticketcost", expected.alias("expected"))
            .filter(F.col("expected").isNull() | (F.col("ticketcost") != F.col("expected"))))


def displaced_holds(fl: Fleet, requests: DataFrame, ticket: DataFrame) -> DataFrame:
    """For paid requests paying within a week of departure: how many stored holds on the
    same cabin and legs they ignore.

    A hold shares a leg with a request if it begins before the request ends and does not end before
    the request begins.  Both are counts of holds up to a point of the cabin's line, so requests
    and holds never meet.  Ticket ids that stand for several spans are few and counted apart."""
    key = ["shipid", "cabinid"]
    late = cut_lineage(routed(requests, fl)
                       .filter(F.col("paymentdate").isNotNull() & F.col("departure").isNotNull()
                               & (F.date_add("paymentdate", HOLD_GRACE_DAYS) > F.col("departure"))))
    holds = (span_bounds(ticket.filter(F.col("paymentdate").isNull()).select("ticketid", *key, "fromport", "toport"), fl.stops)
             .filter("hi > lo AND ticketid IS NOT NULL").select("ticketid", *key, "lo", "hi").distinct())
    holds = cut_lineage(holds.withColumn("spans", F.count("*").over(Window.partitionBy("ticketid"))))
    once, several = holds.filter("spans = 1"), holds.filter("spans > 1")
    mark = lambda bound, **values: F.struct(F.col(bound).alias("p"), *[F.lit(v).alias(n) for n, v in values.items()])
    points = (once.select(*key, F.explode(F.array(mark("lo", begun=1, ended=0), mark("hi", begun=0, ended=1))).alias("e")).groupBy(*key, F.col("e.p").alias("p"))
              .agg(F.sum("e.begun").alias("begun"), F.sum("e.ended").alias("ended")))
    asked = late.filter("hi > lo").select("request_seq", *key, F.explode(F.array(
        mark("hi", is_end=True), mark("lo", is_end=False))).alias("e")).select("request_seq", *key, "e.*")
    line = Window.partitionBy(*key).orderBy("p")
    before = F.coalesce(F.sum("begun").over(line.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    upto = F.coalesce(F.sum("ended").over(line.rangeBetween(Window.unboundedPreceding, 0)), F.lit(0))
    counted = (points.unionByName(asked, allowMissingColumns=True)
               .withColumn("n", F.when(F.col("is_end"), before).otherwise(-upto)).filter("request_seq IS NOT NULL").select("request_seq", "n"))
    again = (late.select("request_seq", *key, F.col("lo").alias("_lo"), F.col("hi").alias("_hi")).join(several, key)
             .filter("_lo < hi AND lo < _hi AND _lo < _hi").groupBy("request_seq").agg(F.count_distinct("ticketid").alias("n")))
    counts = counted.unionByName(again).groupBy("request_seq").agg(F.sum("n").alias("held"))
    return (late.join(counts, "request_seq", "left")
            .select("request_seq", "departure", "paymentdate",
                    F.coalesce("held", F.lit(0)).cast("long").alias("held")))


# ---------------------------------------------------------------- freight

def manifest_weight(items: Column) -> Column:
    """Sum of an item list's weights as stored (repeats count, empty or NULL weighs 0)."""
    zero = F.lit(0).cast(WEIGHT)
    return F.coalesce(F.aggregate(items, zero, lambda acc, it: (acc + F.coalesce(it["weight"], zero))
                                  .cast(WEIGHT)), zero)


def freight_capacity_snapshot(shipmanifest: DataFrame, stops: StopIndex,
                              same_cruise: bool = False) -> DataFrame:
    """Paid and held stored freight weight per ``(shipid, leg)``."""
    bounded = span_bounds(shipmanifest.select("shipid", "fromport", "toport", "paymentdate",
                                              manifest_weight(F.col("items")).alias("_w")), stops)
    weights = [F.col(c).cast(WEIGHT).alias(f"{c}_weight") for c in ("paid", "held")]
    if same_cruise:
        summed = expand_legs(bounded, stops, same_cruise).groupBy("shipid", "leg").agg(*[F.sum(n).alias(c) for c, n in paid_and_held(F.col("_w")).items()])
        return summed.select("shipid", "leg", *weights)
    profile = load_profile(bounded, paid_and_held(F.col("_w")), ["shipid"]).filter("bookings > 0")
    return legs_of(profile, stops).select("shipid", "leg", *weights)


def ship_load(fl: Fleet, requests: DataFrame, shipmanifest: DataFrame) -> DataFrame:
    """Per manifest request: legs, peak visible stored load, tonnage and whether full."""
    r = cut_lineage(routed(requests.select("request_seq", "shipid", "fromport", "toport", "paymentdate"), fl)
                    .select("request_seq", "shipid", "lo", "hi", "legs", "sees_holds")
                    .join(fl.ships.select("shipid", "tonnage"), "shipid", "left"))
    stored = span_bounds(shipmanifest.select("shipid", "fromport", "toport", "paymentdate",
                                             manifest_weight(F.col("items")).alias("_w")), fl.stops)
    profile = load_profile(stored, paid_and_held(F.col("_w")), ["shipid"], r)
    profile = cut_lineage(profile.select("shipid", "seg", "lo", "paid", (F.col("paid") + F.col("held")).alias("all")))
    loads = peaks(r, profile, ["shipid"], ["paid", "all"])
    peak = F.when(F.col("sees_holds"), F.col("all")).otherwise(F.col("paid"))
    return (r.join(loads, "request_seq", "left")
            .select("request_seq", "legs",
                    F.coalesce(peak, F.lit(0)).cast(WEIGHT).alias("peak"), "tonnage",
                    F.coalesce(peak >= F.col("tonnage"), F.lit(False)).alias("full")))


def item_types(requests: DataFrame, cargo: DataFrame, ships: DataFrame, ids: bool = False) -> DataFrame:
    """Per request with a cargo list: ``items`` as an ordered array of (pos, w, ok) where
    ``ok`` says the cargo exists and is of the ship's cargo type; with ``ids`` also ``i``."""
    fields = ["pos", *["i"] * ids, "w", "ok"]
    exploded = (requests.filter(F.col("cargo").isNotNull())
                .select("request_seq", "shipid", F.posexplode_outer("cargo").alias("pos", "it"))
                .select("request_seq", "shipid", (F.col("pos") + 1).cast("int").alias("pos"),
                        F.col("it.i").alias("i"), F.col("it.w").alias("w")))
    kinds = cargo.select(F.col("cargoid").alias("i"), F.col("typeid").alias("_ctype")).dropDuplicates(["i"])
    typed = (exploded.join(kinds, "i", "left")
             .join(ships.select("shipid", "ship_typeid"), "shipid", "left")
             .withColumn("ok", F.coalesce(F.col("_ctype") == F.col("ship_typeid"), F.lit(False))))
    # An empty list has one row without a position, which is not collected.
    item = F.when(F.col("pos").isNotNull(), F.struct(*fields))
    return typed.groupBy("request_seq").agg(F.array_sort(F.collect_list(item)).alias("items"))


def walk_items(items: Column, peak: Column, tonnage: Column) -> Column:
    """Fold over items in order: accept an item when it is of the right type and the running
    accepted weight plus the peak still fits the tonnage.  Skipped weight is given back; a
    NULL weight makes the running weight NULL for good.  Returns struct(a, flags)."""
    init = F.struct(F.lit(0).cast(RUNNING_WEIGHT).alias("a"),
                    F.array().cast("array<boolean>").alias("flags"))

    def step(acc, x):
        a, w = acc["a"], x["w"]
        a2 = a + w
        ok = F.coalesce(x["ok"] & a.isNotNull() & w.isNotNull() & ((a2 + peak) <= tonnage), F.lit(False))
        nxt = F.when(w.isNull(), F.lit(None)).when(ok, a2).otherwise(a).cast(RUNNING_WEIGHT)
        return F.struct(nxt.alias("a"), F.concat(acc["flags"], F.array(ok)).alias("flags"))

    return F.aggregate(items, init, step)


def selected_cargo(fl: Fleet, requests: DataFrame, cargo: DataFrame, loads: DataFrame, ids: bool = False) -> DataFrame:
    """Per request with a cargo list: ``items``, ``walk`` (struct a, flags), peak, tonnage."""
    typed = item_types(requests, cargo, fl.ships, ids)
    base = (loads.select("request_seq", "peak", "tonnage").join(typed, "request_seq", "inner"))
    return base.withColumn("walk", walk_items(F.col("items"), F.col("peak"), F.col("tonnage")))


def select_cargo(fl: Fleet, requests: DataFrame, cargo: DataFrame, loads: DataFrame) -> DataFrame:
    """One row per requested item: accepted or skipped, in list order."""
    s = selected_cargo(fl, requests, cargo, loads, ids=True)
    return (s.select("request_seq", F.posexplode(F.arrays_zip(F.col("items"), F.col("walk.flags")))
                     .alias("_k", "z"))
            .select("request_seq", F.col("z.items.pos").alias("pos"), F.col("z.items.i").alias("cargoid"),
                    F.col("z.items.w").alias("weight"), F.col("z.flags").alias("accepted")))


def freight_price(rate: Column, legs: Column, weight: Column, fee_from: Column, fee_to: Column,
                  costcoef: Column, paid: Column) -> Column:
    """rate x legs x weight + both unloading fees x (1 + surcharge%), rounded half away from
    zero to cents.  An unpaid booking pays the token rate and token fees."""
    token = dec(HOLD_RATE)
    rate = F.when(paid, rate).otherwise(token)
    fee_from = F.when(paid, fee_from).otherwise(token)
    fee_to = F.when(paid, fee_to).otherwise(token)
    carriage = rate.cast("decimal(9,3)") * legs.cast("decimal(10,0)") * weight.cast(RUNNING_WEIGHT)
    fees = (fee_from.cast("decimal(9,2)") + fee_to.cast("decimal(9,2)")) * (
        F.lit(1).cast("decimal(1,0)") + costcoef.cast("decimal(5,2)") * dec("0.01"))
    return F.round(carriage + fees, 2).cast("decimal(38,2)")


def _with_fees(fl: Fleet, df: DataFrame) -> DataFrame:
    ff = fl.stop_fees.select(F.col("numberincruise").alias("fromport"), F.col("fee").alias("fee_from"))
    ft = fl.stop_fees.select(F.col("numberincruise").alias("toport"), F.col("fee").alias("fee_to"))
    return (df.join(ff, "fromport", "left").join(ft, "toport", "left")
            .join(fl.ships.select("shipid", "freight_rate", "costcoef"), "shipid", "left"))


def quote_manifests(fl: Fleet, requests: DataFrame, cargo: DataFrame, shipmanifest: DataFrame) -> DataFrame:
    """Judge every manifest request (with a cargo list) against the stored manifests alone:
    peak, fullness, accepted weight, skipped items and price."""
    with_list = requests.filter(F.col("cargo").isNotNull())
    loads = cut_lineage(ship_load(fl, with_list, shipmanifest))
    sel = selected_cargo(fl, with_list, cargo, loads).select(
        "request_seq", F.col("walk.a").alias("_a"),
        F.size(F.filter(F.col("walk.flags"), lambda f: ~f)).cast("long").alias("skipped"))
    q = _with_fees(fl, with_list.select("request_seq", "shipid", "fromport", "toport", "paymentdate")
                   ).join(loads, "request_seq", "inner").join(sel, "request_seq", "left")
    price = freight_price(F.col("freight_rate"), F.col("legs"), F.col("_a"), F.col("fee_from"),
                          F.col("fee_to"), F.col("costcoef"), F.col("paymentdate").isNotNull())
    return q.select("request_seq", "legs", "peak", "full",
                    F.col("_a").cast(WEIGHT).alias("accepted_weight"),
                    F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped"),
                    price.alias("price"))


def price_manifests(fl: Fleet, requests: DataFrame, cargo: DataFrame, shipmanifest: DataFrame) -> DataFrame:
    """Quote each manifest request (with a cargo list) from rate, legs, accepted weight, both
    unloading fees and the cargo-type surcharge."""
    q = quote_manifests(fl, requests, cargo, shipmanifest)
    return q.select("request_seq", "legs", "accepted_weight", "price")


def overloaded_ship_legs(fl: Fleet, shipmanifest: DataFrame) -> DataFrame:
    """Legs where stored paid freight already exceeds the ship's tonnage.  Only the offending
    segments of a ship are expanded to legs."""
    stored = span_bounds(shipmanifest.filter(F.col("paymentdate").isNotNull())
                         .select("shipid", "fromport", "toport", manifest_weight(F.col("items")).alias("_w")), fl.stops)
    over = load_profile(stored, {"paid": F.col("_w")}, ["shipid"]).join(fl.ships.select("shipid", "tonnage"), "shipid").filter("paid > tonnage")
    return legs_of(over, fl.stops).select("shipid", "leg", F.col("paid").cast(WEIGHT).alias("paid_weight"), "tonnage")


def manifest_price_check(fl: Fleet, shipmanifest: DataFrame) -> DataFrame:
    """Stored manifests whose cost differs from the freight formula over their stored items."""
    m = span_bounds(shipmanifest.select("manifestid", "shipid", "fromport", "toport", "totalcost",
                                        "paymentdate", manifest_weight(F.col("items")).alias("_w")),
                    fl.stops)
    expected = freight_price(F.col("freight_rate"), F.col("legs"), F.col("_w"), F.col("fee_from"),
                             F.col("fee_to"), F.col("costcoef"), F.col("paymentdate").isNotNull())
    return (_with_fees(fl, m).select("manifestid", "totalcost", expected.alias("expected"))
            .filter(F.col("expected").isNull() | (F.col("totalcost") != F.col("expected"))))
