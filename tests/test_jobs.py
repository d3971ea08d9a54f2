"""Jobs that combine others: the whole audit, the proposed deletions and the nightly run."""

from __future__ import annotations

from collections import Counter

from portolan.operators import audit
from portolan.plans import jobs


def test_audit_all_holds_every_violation(spark, odd_dir, tmp_path):
    found = Counter((r.table, r.constraint) for r in jobs.audit_all(spark, odd_dir, f"{tmp_path}/violations").collect())
    single = Counter()
    for name in ("not_null", "checks", "primary_keys", "unique", "foreign_keys"):
        single.update((r.table, r.constraint) for r in getattr(jobs, f"audit_{name}")(spark, odd_dir).collect())
    assert all(found[key] == n for key, n in single.items())
    assert found["ship", "passenger_or_cargo"] == jobs.audit_ship_subtype(spark, odd_dir).count()
    assert set(found) - set(single) == {("ship", "passenger_or_cargo"), ("shipincruise", "captain_in_cruise")}


def test_parent_changes_count_all_children(spark):
    db = {"port": spark.createDataFrame([(1,), (2,), (3,)], "portid long"),
          "portincruise": spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 1, 2)], "numberincruise long, cruiseid long, portid long"),
          "ticket": spark.createDataFrame([(1, 7), (1, 7), (2, None)], "ticketid long, clientid long").selectExpr("*", "5L AS shipid")}
    proposals = spark.createDataFrame([("port", 1), ("port", 3), ("client", 7), ("ship", 5)], "parent_table string, parent_key long")
    got = {(r.parent_table, r.parent_key, r.constraint): r.children for r in audit.audit_parent_changes(db, proposals).collect()}
    assert got == {("port", 1, "portincruise_portid_fkey"): 2, ("client", 7, "ticket_clientid_fkey"): 2, ("ship", 5, "ticket_shipid_cabinid_fkey"): 3}


def test_nightly_run_and_outcomes_agree(spark, odd_dir, tmp_path):
    written = [tuple(r) for r in jobs.booking_batch(spark, odd_dir, f"{tmp_path}/run").collect()]
    calls = spark.read.parquet(f"{odd_dir}/booking_request.parquet").select("request_seq").distinct().count()
    assert len(written) == len({r[0] for r in written}) == calls
    assert any("malformed" in r for r in written)
    assert Counter(tuple(r) for r in jobs.booking_outcomes(spark, odd_dir).collect()) == Counter(written)
