"""Loading, conformance, merges, the report pack and the approximate counts."""

from __future__ import annotations

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from portolan.operators import approx, maintenance
from portolan.plans import jobs
from portolan.sources.tables import read_tables


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _duck(folder: str, sql: str):
    return duckdb.sql(sql.replace("{d}", folder)).fetchall()


def test_load_tables_counts_every_row_and_element(spark, odd_dir):
    got = {r["table"]: r["rows"] for r in jobs.load_tables(spark, odd_dir, tempfile.mkdtemp()).collect()}
    assert len(got) == 18
    q = "SELECT count(*) FROM read_parquet('{d}/%s.parquet')"
    for name in ("port", "cargo", "captain", "client", "cruise", "portincruise", "shipincruise",
                 "ticket", "booking_request"):
        assert got[name] == _duck(odd_dir, q % name)[0][0]
    assert got["ship"] + 0 == _duck(odd_dir, q % "ship")[0][0]
    assert got["cabin"] == _duck(odd_dir, "SELECT count(*) FROM (SELECT unnest(cabins) FROM read_parquet('{d}/ship.parquet'))")[0][0]
    assert got["shipmanifestrow"] == _duck(odd_dir, "SELECT sum(len(items)) FROM read_parquet('{d}/shipmanifest.parquet')")[0][0]
    assert got["actofdecommission"] == _duck(odd_dir, "SELECT count(decommission) FROM read_parquet('{d}/ship.parquet')")[0][0]
    assert got["cargotype"] == _duck(odd_dir, "SELECT count(*) FROM read_parquet('{d}/refcode.parquet') WHERE codeset = 'cargotype'")[0][0]


def test_conform_splits_every_row(spark, odd_dir):
    db = read_tables(spark, odd_dir, ["refcode", "port", "captain", "client", "ship"])
    report, split = maintenance.conform_rows(db)
    for table, (good, bad) in split.items():
        assert good.count() + bad.count() == db[table].count()
    rejected = sum(bad.count() for _, bad in split.values())
    assert rejected == report.select("table", "row_key").distinct().count()


def test_defaults_never_fill_present_columns(spark, small):
    cruise = read_tables(spark, small, ["cruise"])["cruise"]
    with_null = cruise.withColumn("warships", F.lit(None).cast("int"))
    filled, report = maintenance.apply_defaults(with_null, "cruise", "2026-06-30", "x")
    assert report.count() == 0
    assert filled.filter(F.col("warships").isNotNull()).count() == 0
    filled, report = maintenance.apply_defaults(cruise.drop("warships"), "cruise", "2026-06-30", "x")
    assert report.count() == cruise.count()
    assert filled.filter(F.col("warships") == 0).count() == cruise.count()


def test_report_pack_rows_equal_reports(spark, small):
    counts = {r["report"]: r["rows"] for r in jobs.report_pack(spark, small, out_dir=tempfile.mkdtemp()).collect()}
    assert counts["cruise_revenue"] == jobs.cruise_revenue(spark, small).count()
    assert counts["ship_activity"] == jobs.ship_activity(spark, small).count()
    assert len(counts) == 6


def _within(est, exact):
    return abs(est - exact) <= (1 if exact < 20 else 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximations_stay_within_tolerance(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    db = read_tables(spark, path, ["ship", "ticket", "shipmanifest", "shipincruise", "portincruise", "cruise"])
    est = {r["shipid"]: r for r in approx.approx_ship_activity(db["ship"], db["ticket"], db["shipmanifest"],
                                                                db["shipincruise"]).collect()}
    exact = dict((r[0], r[1:]) for r in _duck(path, """
        SELECT s.shipid,
          (SELECT count(DISTINCT cruiseid) FROM read_parquet('{d}/shipincruise.parquet') x WHERE x.shipid = s.shipid),
          (SELECT count(DISTINCT ticketid) FROM read_parquet('{d}/ticket.parquet') t WHERE t.shipid = s.shipid)
          + (SELECT count(DISTINCT manifestid) FROM read_parquet('{d}/shipmanifest.parquet') m WHERE m.shipid = s.shipid),
          (SELECT count(DISTINCT clientid) FROM (SELECT shipid, clientid FROM read_parquet('{d}/ticket.parquet')
             UNION ALL SELECT shipid, clientid FROM read_parquet('{d}/shipmanifest.parquet')) b WHERE b.shipid = s.shipid)
        FROM read_parquet('{d}/ship.parquet') s"""))
    for shipid, (c, b, cl) in exact.items():
        r = est[shipid]
        assert _within(r["cruises_est"], c) and _within(r["bookings_est"], b) and _within(r["clients_est"], cl)
    cruise_est = {r["cruiseid"]: r["clients_est"] for r in approx.approx_cruise_clients(
        db["ticket"], db["shipmanifest"], db["portincruise"], db["cruise"]).collect()}
    exact_cruise = dict(_duck(path, """
        SELECT s.cruiseid, count(DISTINCT b.clientid) FROM
          (SELECT clientid, fromport FROM read_parquet('{d}/ticket.parquet') WHERE paymentdate IS NOT NULL
           UNION ALL SELECT clientid, fromport FROM read_parquet('{d}/shipmanifest.parquet') WHERE paymentdate IS NOT NULL) b
        JOIN read_parquet('{d}/portincruise.parquet') s ON s.numberincruise = b.fromport
        WHERE s.cruiseid IN (SELECT cruiseid FROM read_parquet('{d}/cruise.parquet'))
        GROUP BY s.cruiseid"""))
    assert set(cruise_est) == set(exact_cruise)
    assert all(_within(cruise_est[k], v) for k, v in exact_cruise.items())
