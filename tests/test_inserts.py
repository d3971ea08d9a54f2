"""Validated inserts against going through the rows one by one."""

from __future__ import annotations

import datetime as dt
import random

from portolan.operators import audit, inserts


def test_claims_are_given_in_order(spark):
    pick = random.Random(2)
    # Chains: row i shares one claim with the row before it and one with the row behind it.
    rows = {i: {f"c{i}", f"c{i + 1}"} for i in range(12)}
    rows |= {100 + i: {f"a{pick.randint(0, 9)}", f"b{pick.randint(0, 9)}"} for i in range(60)}
    claims = spark.createDataFrame([(p, c) for p, own in rows.items() for c in own], "position long, claim string")
    given, want = set(), set()
    for position in sorted(rows):
        if not rows[position] & given:
            given |= rows[position]
            want.add(position)
    assert [r.position for r in inserts.settle(claims).orderBy("position").collect()] == sorted(want)


def test_reasons_of_refused_ports(spark):
    schema = ("portid long, latitude decimal(6,4), longitude decimal(7,4), portname string, staycost decimal(9,2), "
              "unloadcost decimal(9,2), countrycode int")
    from decimal import Decimal as D

    port = lambda i, x, name="p", cost=1, country=7: (i, D(x), D(x), name, D(cost), D(1), country)
    stored = spark.createDataFrame([port(2, 2, "two")], schema)
    rows = [port(1, 1, "one"), port(3, 1, "three"), port(5, 5, "two", country=9), port(7, 7, "seven", country=9), port(9, 9, "seven"),
            port(11, 95, "north"), port(13, 13, "x" * 201, cost=0), port(15, 15, None), port(17, 17, "seven")]
    codes = spark.createDataFrame([("country", 7), ("cargotype", 9)], "codeset string, code int")
    incoming = spark.createDataFrame(rows, schema).selectExpr("*", "portid AS position")
    got = {r.portid: r.reason for r in inserts.insert_master_rows("port", stored, incoming, codes).collect()}
    assert got == {1: None, 3: "unique", 5: "unique", 7: "foreign_key", 9: None, 11: "check", 13: "length", 15: "not_null", 17: "unique"}
    assert inserts.insert_master_rows("port", stored, incoming.limit(0), codes).count() == 0


def test_an_earlier_accepted_row_counts_before_a_stored_overlap(spark):
    day = dt.date(2024, 1, 1)
    cruise = spark.createDataFrame([(1, day, day), (2, day, day)], "cruiseid long, depdate date, ardate date")
    ship = spark.createDataFrame([(1,), (2,)], "shipid long")
    captain = spark.createDataFrame([(1,), (2,)], "captainid long")
    stored = spark.createDataFrame([(2, 2, 2)], "cruiseid long, shipid long, captainid long")
    incoming = spark.createDataFrame([(1, 1, 1, 1), (2, 1, 1, 2), (3, 1, 2, 2)], "position long, cruiseid long, shipid long, captainid long")
    judged = inserts.insert_assignments(stored, incoming, cruise, ship, captain)
    assert {r.position: r.reason for r in judged.collect()} == {1: None, 2: "primary_key", 3: "captain_overlap"}


def test_overlapping_ranges_of_any_length(spark):
    pick, day = random.Random(6), dt.date(2000, 1, 1)
    rows = []
    for i in range(150):
        start = day + dt.timedelta(days=pick.randint(-3000, 3000))
        rows.append((pick.randint(0, 2), i, start, start + dt.timedelta(days=pick.choice([-2, 0, 1, 3, 8, 40, 900]))))
    rows += [(0, 900, dt.date(1, 1, 1), dt.date(5001, 1, 1)), (0, 901, None, day)]
    ranges = spark.createDataFrame(rows, "captainid int, n int, depdate date, ardate date")
    got = sorted((r.a_n, r.b_n) for r in audit.overlapping_pairs(ranges, ["n"]).collect())
    dated = [r for r in rows if r[2]]
    want = [(a[1], b[1]) for i, a in enumerate(dated) for b in dated[i + 1:] if a[0] == b[0] and b[2] <= a[3] and b[3] >= a[2]]
    assert got == sorted(want)
