"""Jobs that change stored tables, against row-by-row models."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from portolan.plans import upkeep


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_captains_are_reassigned_one_by_one(spark, data_root, tmp_path, folder):
    rows = lambda name: pq.read_table(f"{data_root}/{folder}/{name}.parquet").to_pylist()
    may = {}
    for c in rows("captain"):
        may.setdefault(c["captainid"], c["permiss"])
    able = sorted(i for i, permitted in may.items() if permitted)
    dates = {}
    for c in rows("cruise"):
        dates.setdefault(c["cruiseid"], (c["depdate"], c["ardate"]))
    now = {(r["cruiseid"], r["shipid"], r["captainid"]) for r in rows("shipincruise")}
    want = {}
    for cruise, ship, old in sorted(r for r in now if may.get(r[2]) is False):
        new = next((i for i in able if i > old), able[0])
        meets = lambda other: cruise in dates and other in dates and dates[other][0] <= dates[cruise][1] and dates[other][1] >= dates[cruise][0]
        if any(c == cruise and p == new for c, s, p in now):
            reason = "unique"
        elif any(p == new and c != cruise and meets(c) for c, s, p in now):
            reason = "captain_overlap"
        else:
            reason = None
            now = now - {(cruise, ship, old)} | {(cruise, ship, new)}
        want[cruise, ship, old] = (new, reason)
    got = upkeep.reassign_captains(spark, f"{data_root}/{folder}", out_dir=f"{tmp_path}/out").collect()
    assert {(r.cruiseid, r.shipid, r.old_captainid): (r.new_captainid, r.reason) for r in got} == want
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/shipincruise").collect()} == now


def test_renumbered_tables_are_released_together(spark, sf_small, tmp_path):
    upkeep.renumber_stops(spark, sf_small, out_dir=f"{tmp_path}/out").count()
    paths = {r.table: r.path for r in spark.read.parquet(f"{tmp_path}/out/release").collect()}
    assert set(paths) == {"portincruise", "ticket", "ticket_quarantine", "shipmanifest", "shipmanifest_quarantine"}
    stops = spark.read.parquet(paths["portincruise"])
    assert sorted(r.numberincruise for r in stops.collect()) == list(range(1, stops.count() + 1))
    for table in ("ticket", "shipmanifest"):
        moved = spark.read.parquet(paths[table])
        for end in ("fromport", "toport"):
            assert moved.join(stops, moved[end] == stops.numberincruise, "left_anti").isEmpty()
        assert moved.count() + spark.read.parquet(paths[f"{table}_quarantine"]).count() == spark.read.parquet(f"{sf_small}/{table}.parquet").count()
