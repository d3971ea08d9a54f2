"""Runnable jobs: each takes a session and the folder holding the stored tables and returns
its result as a DataFrame.  They read only the tables they need, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import admission as _admission
from portolan.operators import approx as _approx
from portolan.operators import audit as _audit
from portolan.operators import booking as _booking
from portolan.operators import capacity as _capacity
from portolan.operators import ledger as _ledger
from portolan.operators import legs as _legs
from portolan.operators import maintenance as _maintenance
from portolan.operators import reports as _reports
from portolan.plans import batch as _batch
from portolan.session import checkpoint_dir, cut_lineage, run_id, snapshot_path, write_snapshot
from portolan.sources import requests as _requests
from portolan.sources import tables as _tables
from portolan.streaming import batches as _batches
from portolan.streaming import streams as _streams
from portolan.sources.tables import logical_tables, read_tables


def stop_ordinals(spark: SparkSession, path: str) -> DataFrame:
    """Dense global ordinal and in-cruise position of every stop."""
    db = read_tables(spark, path, ["portincruise"])
    return _legs.stop_ordinals(db["portincruise"])


def route_legs(spark: SparkSession, path: str) -> DataFrame:
    """Legs, first and last leg, origin cruise and departure of every booking call."""
    db = read_tables(spark, path, ["booking_request", "portincruise", "cruise"])
    return _legs.route_legs(db["booking_request"], db["portincruise"], db["cruise"])


# Closing date of the reporting period the report jobs use unless told otherwise.
PERIOD_CLOSE = "2026-06-30"


def _db(spark: SparkSession, path: str, *names: str) -> dict[str, DataFrame]:
    return logical_tables(read_tables(spark, path, names))


def ship_activity(spark: SparkSession, path: str) -> DataFrame:
    """Cruises, bookings and revenue per ship; equal prices summed once."""
    db = _db(spark, path, "ship", "ticket", "shipmanifest", "shipincruise")
    return _reports.ship_activity(db["ship"], db["ticket"], db["shipmanifest"], db["shipincruise"])


def ship_activity_true_totals(spark: SparkSession, path: str) -> DataFrame:
    """Cruises, bookings and true revenue totals per ship."""
    db = _db(spark, path, "ship", "ticket", "shipmanifest", "shipincruise")
    return _reports.ship_activity(db["ship"], db["ticket"], db["shipmanifest"], db["shipincruise"],
                                  distinct_sums=False)


def busiest_captains(spark: SparkSession, path: str) -> DataFrame:
    """Captains tied for most cruises with ship mix, stop visits and countries."""
    db = _db(spark, path, "captain", "shipincruise", "ship", "cruise", "portincruise", "port")
    return _reports.busiest_captains(db["captain"], db["shipincruise"], db["ship"], db["cruise"],
                                     db["portincruise"], db["port"])


def busiest_captains_passenger(spark: SparkSession, path: str) -> DataFrame:
    """Busiest captains ranked over cruises with stops, keeping passenger captains."""
    db = _db(spark, path, "captain", "shipincruise", "ship", "cruise", "portincruise", "port")
    return _reports.busiest_captains_passenger(db["captain"], db["shipincruise"], db["ship"],
                                               db["cruise"], db["portincruise"], db["port"])


def cruise_revenue(spark: SparkSession, path: str, as_of: str = PERIOD_CLOSE) -> DataFrame:
    """Stops, convoy size and paid revenue of the cruises of the last year."""
    db = _db(spark, path, "cruise", "portincruise", "shipincruise", "ticket", "shipmanifest")
    return _reports.cruise_revenue(db["cruise"], db["portincruise"], db["shipincruise"],
                                   db["ticket"], db["shipmanifest"], as_of=as_of)


def client_activity(spark: SparkSession, path: str) -> DataFrame:
    """Paid bookings, span lengths and cruises per client."""
    db = _db(spark, path, "client", "ticket", "shipmanifest", "portincruise")
    return _reports.client_activity(db["client"], db["ticket"], db["shipmanifest"],
                                    db["portincruise"])


def client_activity_true_totals(spark: SparkSession, path: str) -> DataFrame:
    """Client activity with span lengths summed per booking."""
    db = _db(spark, path, "client", "ticket", "shipmanifest", "portincruise")
    return _reports.client_activity(db["client"], db["ticket"], db["shipmanifest"],
                                    db["portincruise"], distinct_sums=False)


def decommission_reasons(spark: SparkSession, path: str, as_of: str = PERIOD_CLOSE) -> DataFrame:
    """Ships retired per year over five years and the commonest reasons."""
    db = _db(spark, path, "ship", "refcode")
    return _reports.decommission_reasons(db["actofdecommission"], db["decommissionreason"],
                                         as_of=as_of)


AUDITED = ("refcode", "port", "cargo", "captain", "client", "ship", "cruise", "portincruise",
           "shipincruise", "ticket", "shipmanifest")


def audit_not_null(spark: SparkSession, path: str) -> DataFrame:
    """NULLs in required columns of every logical table."""
    return _audit.audit_not_null(read_tables(spark, path, AUDITED))


def audit_checks(spark: SparkSession, path: str) -> DataFrame:
    """Rows breaking the declared range, enumeration and cross-column rules."""
    return _audit.audit_checks(read_tables(spark, path, AUDITED))


def audit_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    """Duplicated primary-key values."""
    return _audit.audit_primary_keys(read_tables(spark, path, AUDITED))


def audit_unique(spark: SparkSession, path: str) -> DataFrame:
    """Duplicated alternate-key values."""
    return _audit.audit_unique(read_tables(spark, path, AUDITED))


def audit_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    """Child rows whose references have no parent."""
    return _audit.audit_foreign_keys(read_tables(spark, path, AUDITED))


def audit_ship_subtype(spark: SparkSession, path: str) -> DataFrame:
    """Ships whose type disagrees with the cargo-only columns."""
    return _audit.audit_ship_subtype(read_tables(spark, path, ["ship"])["ship"])


def audit_captain_overlaps(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of one captain's assignments on cruises whose dates meet."""
    db = read_tables(spark, path, ["shipincruise", "cruise"])
    return _audit.audit_captain_overlaps(db["shipincruise"], db["cruise"])


def audit_booking_spans(spark: SparkSession, path: str) -> DataFrame:
    """Stored bookings with empty, unknown, cross-cruise or foreign-stop spans."""
    db = read_tables(spark, path, ["ticket", "shipmanifest", "portincruise"])
    return _audit.audit_booking_spans(db["ticket"], db["shipmanifest"], db["portincruise"])


def audit_all(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """One integrity pass: every violation written to one new snapshot table, read back."""
    violations = _audit.audit_all(read_tables(spark, path, AUDITED))
    target = out_dir or snapshot_path(spark, "violations")
    write_snapshot(violations, target)
    return spark.read.parquet(target)


BOOKING = ("booking_request", "ticket", "shipmanifest", "client", "ship", "cargo", "port",
           "refcode", "portincruise", "cruise")


def _fleet(spark: SparkSession, path: str, *names: str):
    db = read_tables(spark, path, names)
    return db, _booking.fleet(db)


def ticket_capacity_snapshot(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Paid and held stored tickets per ship, cabin and leg, written as a snapshot."""
    db, fl = _fleet(spark, path, "ticket", "portincruise")
    target = out_dir or snapshot_path(spark, "ticket_capacity")
    write_snapshot(_booking.ticket_capacity_snapshot(db["ticket"], fl.stops), target, options=_booking.SNAPSHOT_FORMAT)
    return spark.read.parquet(target)


def freight_capacity_snapshot(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Paid and held stored freight weight per ship and leg, written as a snapshot."""
    db, fl = _fleet(spark, path, "shipmanifest", "portincruise")
    target = out_dir or snapshot_path(spark, "freight_capacity")
    write_snapshot(_booking.freight_capacity_snapshot(db["shipmanifest"], fl.stops), target, options=_booking.SNAPSHOT_FORMAT)
    return spark.read.parquet(target)


def overbooked_cabin_legs(spark: SparkSession, path: str) -> DataFrame:
    """Legs where stored paid tickets exceed the cabin's seats."""
    db, fl = _fleet(spark, path, "ticket", "ship", "refcode", "portincruise")
    return _booking.overbooked_cabin_legs(fl, db["ticket"])


def overloaded_ship_legs(spark: SparkSession, path: str) -> DataFrame:
    """Legs where stored paid freight exceeds the ship's tonnage."""
    db, fl = _fleet(spark, path, "shipmanifest", "ship", "refcode", "portincruise")
    return _booking.overloaded_ship_legs(fl, db["shipmanifest"])


def cabin_occupancy(spark: SparkSession, path: str) -> DataFrame:
    """Visible stored tickets per ticket request and leg, against seats."""
    db, fl = _fleet(spark, path, "booking_request", "ticket", "ship", "refcode", "portincruise", "cruise")
    req = _booking.distinct_requests(db["booking_request"], "ticket")
    return _booking.cabin_occupancy(fl, req, db["ticket"])


def price_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Price quote of every ticket request."""
    db, fl = _fleet(spark, path, "booking_request", "ship", "refcode", "portincruise")
    return _booking.price_tickets(fl, _booking.distinct_requests(db["booking_request"], "ticket"))


def quote_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Every ticket request judged against the stored tickets alone."""
    db, fl = _fleet(spark, path, "booking_request", "ticket", "client", "ship", "refcode",
                    "portincruise", "cruise")
    req = _booking.distinct_requests(db["booking_request"], "ticket")
    return _booking.quote_tickets(fl, req, db["ticket"], db["client"])


def ticket_price_check(spark: SparkSession, path: str) -> DataFrame:
    """Stored tickets whose cost disagrees with rate times legs."""
    db, fl = _fleet(spark, path, "ticket", "ship", "refcode", "portincruise")
    return _booking.ticket_price_check(fl, db["ticket"])


def displaced_holds(spark: SparkSession, path: str) -> DataFrame:
    """Stored holds that late-paying ticket requests ignore."""
    db, fl = _fleet(spark, path, "booking_request", "ticket", "portincruise", "cruise")
    return _booking.displaced_holds(fl, _booking.distinct_requests(db["booking_request"], "ticket"),
                                    db["ticket"])


def ship_load(spark: SparkSession, path: str) -> DataFrame:
    """Peak visible stored freight per manifest request, against tonnage."""
    db, fl = _fleet(spark, path, "booking_request", "shipmanifest", "ship", "refcode",
                    "portincruise", "cruise")
    req = _booking.distinct_requests(db["booking_request"], "manifest")
    return _booking.ship_load(fl, req, db["shipmanifest"])


def select_cargo(spark: SparkSession, path: str) -> DataFrame:
    """Accepted and skipped items of every manifest request, in list order."""
    db, fl = _fleet(spark, path, "booking_request", "shipmanifest", "ship", "cargo", "refcode",
                    "portincruise", "cruise")
    req = _booking.distinct_requests(db["booking_request"], "manifest").filter("cargo IS NOT NULL")
    loads = _booking.ship_load(fl, req, db["shipmanifest"])
    return _booking.select_cargo(fl, req, db["cargo"], loads)


def price_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Price quote of every manifest request."""
    db, fl = _fleet(spark, path, *BOOKING)
    req = _booking.distinct_requests(db["booking_request"], "manifest")
    return _booking.price_manifests(fl, req, db["cargo"], db["shipmanifest"])


def quote_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Every manifest request judged against the stored manifests alone."""
    db, fl = _fleet(spark, path, *BOOKING)
    req = _booking.distinct_requests(db["booking_request"], "manifest")
    return _booking.quote_manifests(fl, req, db["cargo"], db["shipmanifest"])


def manifest_price_check(spark: SparkSession, path: str) -> DataFrame:
    """Stored manifests whose cost disagrees with the freight formula."""
    db, fl = _fleet(spark, path, "shipmanifest", "ship", "port", "refcode", "portincruise")
    return _booking.manifest_price_check(fl, db["shipmanifest"])


def _outcome_paths(spark: SparkSession, out_dir: str | None, *names: str) -> list[str]:
    run = run_id()
    return [f"{out_dir.rstrip('/')}/{n}" if out_dir else snapshot_path(spark, n, run) for n in names]


def buy_tickets(spark: SparkSession, path: str, out_dir: str | None = None,
                same_cruise: bool = False) -> DataFrame:
    """Admit ticket requests in call order; write the outcomes and the new ticket snapshot."""
    db, fl = _fleet(spark, path, "booking_request", "ticket", "client", "ship", "refcode",
                    "portincruise", "cruise")
    req = _booking.distinct_requests(db["booking_request"], "ticket")
    outcomes_path, tickets_path = _outcome_paths(
        spark, out_dir, "ticket_outcomes_same_cruise" if same_cruise else "ticket_outcomes", "ticket")
    write_snapshot(_admission.buy_tickets(fl, req, db["ticket"], db["client"], same_cruise), outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    if not same_cruise:
        write_snapshot(_ledger.merge_tickets(db["ticket"], _admission.accepted_tickets(outcomes, req)),
                       tickets_path)
    return outcomes


def buy_tickets_same_cruise(spark: SparkSession, path: str) -> DataFrame:
    """Ticket admission where spans must stay within the origin cruise."""
    return buy_tickets(spark, path, same_cruise=True)


def buy_manifests(spark: SparkSession, path: str, out_dir: str | None = None,
                  same_cruise: bool = False) -> DataFrame:
    """Admit manifest requests in call order; write the outcomes and the new manifest snapshot."""
    db, fl = _fleet(spark, path, *BOOKING)
    req = _booking.distinct_requests(db["booking_request"], "manifest")
    outcomes_path, manifests_path = _outcome_paths(
        spark, out_dir, "manifest_outcomes_same_cruise" if same_cruise else "manifest_outcomes",
        "shipmanifest")
    write_snapshot(_admission.buy_manifests(fl, req, db["shipmanifest"], db["client"], db["cargo"],
                                            same_cruise), outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    if not same_cruise:
        write_snapshot(_ledger.merge_manifests(db["shipmanifest"],
                                               _admission.accepted_manifests(outcomes, req)),
                       manifests_path)
    return outcomes


def buy_manifests_same_cruise(spark: SparkSession, path: str) -> DataFrame:
    """Manifest admission where spans must stay within the origin cruise."""
    return buy_manifests(spark, path, same_cruise=True)


def load_tables(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Typed load: the eighteen logical tables written as new snapshots, with row counts."""
    return _tables.load_tables(spark, path, out_dir)


def conform_rows(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Text-length conformance: conforming and rejected rows written per table; the report
    of over-long values returned."""
    report, split = _maintenance.conform_rows(read_tables(spark, path, ["refcode", "port", "captain",
                                                                          "client", "ship"]))
    run = run_id()
    for table, (good, bad) in split.items():
        base = f"{out_dir.rstrip('/')}/{table}" if out_dir else None
        write_snapshot(good, f"{base}/conforming" if base else snapshot_path(spark, f"{table}_conforming", run))
        write_snapshot(bad, f"{base}/rejected" if base else snapshot_path(spark, f"{table}_rejected", run))
    return report


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    """Manifest ids for the new manifest calls, after the stored ones, in call order."""
    db = read_tables(spark, path, ["shipmanifest", "booking_request"])
    calls = db["booking_request"].filter("kind = 'manifest'").select("request_seq")
    return _maintenance.assign_ids(calls, "request_seq", db["shipmanifest"], "manifestid")


def update_rows(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Mark ships with a decommission act as retired, re-validating each changed row; the
    new ship table is written as a snapshot and the change report returned."""
    ship = read_tables(spark, path, ["ship"])["ship"]
    updated, report = _maintenance.update_ships(ship, _maintenance.retire_changes(ship))
    write_snapshot(updated, out_dir or snapshot_path(spark, "ship"))
    return report


def ingest_requests(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicate booking calls, write valid ticket and manifest requests and quarantine
    malformed calls; return one row per distinct call."""
    calls = cut_lineage(_requests.ingest_requests(read_tables(spark, path, ["booking_request"])
                                                  ["booking_request"]))
    tickets, manifests, quarantine = _requests.split_requests(calls)
    paths = _outcome_paths(spark, out_dir, "ticket_requests", "manifest_requests", "quarantine")
    for df, target in zip((tickets, manifests, quarantine), paths):
        write_snapshot(df, target)
    return calls.select("request_seq", "kind", "copies", "valid", "problem")


def merge_tickets(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Stored tickets plus the accepted ticket bookings, written as a new snapshot."""
    db, fl = _fleet(spark, path, "booking_request", "ticket", "client", "ship", "refcode",
                    "portincruise", "cruise")
    req = _booking.distinct_requests(db["booking_request"], "ticket")
    outcomes = cut_lineage(_admission.buy_tickets(fl, req, db["ticket"], db["client"]))
    merged = _ledger.merge_tickets(db["ticket"], _admission.accepted_tickets(outcomes, req))
    target = out_dir or snapshot_path(spark, "ticket")
    write_snapshot(merged, target)
    return spark.read.parquet(target)


def merge_manifests(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Stored manifests plus the accepted manifest bookings with their cargo rows, written
    as a new snapshot."""
    db, fl = _fleet(spark, path, *BOOKING)
    req = _booking.distinct_requests(db["booking_request"], "manifest")
    outcomes = cut_lineage(_admission.buy_manifests(fl, req, db["shipmanifest"], db["client"], db["cargo"]))
    merged = _ledger.merge_manifests(db["shipmanifest"], _admission.accepted_manifests(outcomes, req))
    target = out_dir or snapshot_path(spark, "shipmanifest")
    write_snapshot(merged, target)
    return spark.read.parquet(target)


def booking_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """One outcome per distinct booking call from ticket and manifest admission."""
    db, fl = _fleet(spark, path, *BOOKING)
    return _batch.booking_outcomes(fl, db)


def booking_batch(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The nightly booking run: ingest, admit in call order, merge both ledgers and write the
    outcomes; returns the written outcomes."""
    db, fl = _fleet(spark, path, *BOOKING)
    return _batch.booking_batch(spark, fl, db, out_dir)


def report_pack(spark: SparkSession, path: str, as_of: str = PERIOD_CLOSE,
                out_dir: str | None = None) -> DataFrame:
    """The six reports for one as-of date, each written as a table; returns their row counts."""
    return _batch.report_pack(spark, logical_tables(read_tables(spark, path, [
        "ship", "captain", "client", "cruise", "portincruise", "port", "shipincruise", "ticket",
        "shipmanifest", "refcode"])), as_of, out_dir)


def approx_ship_activity(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct cruises, bookings and clients per ship."""
    db = read_tables(spark, path, ["ship", "ticket", "shipmanifest", "shipincruise"])
    return _approx.approx_ship_activity(db["ship"], db["ticket"], db["shipmanifest"], db["shipincruise"])


def approx_cruise_clients(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct paying clients per cruise."""
    db = read_tables(spark, path, ["ticket", "shipmanifest", "portincruise", "cruise"])
    return _approx.approx_cruise_clients(db["ticket"], db["shipmanifest"], db["portincruise"], db["cruise"])


def _stream_state(spark: SparkSession, name: str, state_dir: str | None = None):
    """Output log and checkpoint of a stream; reusing ``state_dir`` resumes a stopped stream
    where it left off."""
    if state_dir:
        base = state_dir.rstrip("/")
        return _batches.BatchLog(spark, f"{base}/output"), f"{base}/checkpoint"
    run = run_id()
    log = _batches.BatchLog(spark, snapshot_path(spark, name, run))
    return log, f"{checkpoint_dir(spark)}/streams/{name}/{run}"


# Input of a micro-batch.  Each costs a fixed time and reads the state again, so their number
# follows the size of the table, not how many files it is stored in.
BATCH_BYTES = 1 << 30


def _arriving(spark: SparkSession, path: str, table: str) -> DataFrame:
    return _streams.file_stream(spark, f"{path.rstrip('/')}/{table}*.parquet", table, max_bytes=BATCH_BYTES)


def request_stream_ingest(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    """Booking calls read as a stream: repeats dropped, late arrivals flagged, valid requests
    written per kind and malformed calls quarantined; one row per distinct call."""
    log, checkpoint = _stream_state(spark, "request_intake", state_dir)
    _streams.run_until_caught_up(_arriving(spark, path, "booking_request"),
                                 _streams.request_intake_handler(spark, log), checkpoint)
    return _streams.request_intake_result(log)


def validate_stream(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    """Ship assignments validated as they arrive; one outcome per arriving row."""
    db = read_tables(spark, path, ["cruise", "ship", "captain"])
    log, checkpoint = _stream_state(spark, "assignment_intake", state_dir)
    _streams.run_until_caught_up(_arriving(spark, path, "shipincruise"),
                                 _streams.assignment_handler(spark, log, db["cruise"], db["ship"],
                                                             db["captain"]), checkpoint)
    return log.read("outcomes", _streams.ASSIGNMENT_OUTCOME)


def book_ticket_stream(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    """Ticket calls admitted as they arrive, the ledger growing batch by batch."""
    db, fl = _fleet(spark, path, "ticket", "client", "ship", "refcode", "portincruise", "cruise")
    log, checkpoint = _stream_state(spark, "ticket_booking", state_dir)
    _streams.run_until_caught_up(_arriving(spark, path, "booking_request"),
                                 _streams.ticket_booking_handler(spark, log, fl, db["ticket"], db["client"]),
                                 checkpoint)
    return log.read("outcomes", _streams.TICKET_OUTCOME_SCHEMA)


def book_manifest_stream(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    """Manifest calls admitted as they arrive, the ledger growing batch by batch."""
    db, fl = _fleet(spark, path, "shipmanifest", "client", "ship", "cargo", "port", "refcode",
                    "portincruise", "cruise")
    log, checkpoint = _stream_state(spark, "manifest_booking", state_dir)
    _streams.run_until_caught_up(_arriving(spark, path, "booking_request"),
                                 _streams.manifest_booking_handler(spark, log, fl, db["shipmanifest"],
                                                                   db["client"], db["cargo"]), checkpoint)
    return log.read("outcomes", _streams.MANIFEST_OUTCOME_SCHEMA)


def captain_schedule_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Rest days between each captain's consecutive cruises."""
    db = read_tables(spark, path, ["shipincruise", "cruise"])
    return _reports.captain_schedule_gaps(db["shipincruise"], db["cruise"])


def ship_utilisation(spark: SparkSession, path: str) -> DataFrame:
    """Share of seats and tonnage sold on each leg that a ship sails."""
    db = read_tables(spark, path, ["shipincruise", "portincruise", "ship", "refcode", "ticket", "shipmanifest"])
    return _capacity.ship_utilisation(_booking.cabin_rates(db["ship"], db["refcode"]), db["ship"], db["shipincruise"],
                                      db["portincruise"], db["ticket"], db["shipmanifest"])


def client_lifetime_value(spark: SparkSession, path: str, as_of: str = PERIOD_CLOSE) -> DataFrame:
    """Paid revenue per client over rolling years and to date."""
    db = read_tables(spark, path, ["client", "ticket", "shipmanifest", "portincruise", "cruise"])
    return _reports.client_lifetime_value(db["client"], db["ticket"], db["shipmanifest"], db["portincruise"],
                                          db["cruise"], as_of=as_of)


def release_expired_holds(spark: SparkSession, path: str, as_of: str = PERIOD_CLOSE, out_dir: str | None = None) -> DataFrame:
    """Write tickets and manifests without expired holds, and the released holds; returns these."""
    db = read_tables(spark, path, ["ticket", "shipmanifest", "portincruise", "cruise"])
    run = run_id()
    target = lambda name: f"{out_dir.rstrip('/')}/{name}" if out_dir else snapshot_path(spark, name, run)
    released = []
    for name, key in (("ticket", "ticketid"), ("shipmanifest", "manifestid")):
        judged = _capacity.with_expiry(db[name], db["portincruise"], db["cruise"], as_of)
        write_snapshot(judged.filter("not expired").select(*db[name].columns), target(name))
        released.append(judged.filter("expired").select(F.lit(name).alias("table"), F.col(key).alias("bookingid"),
                                                        "shipid", "departure"))
    return spark.read.parquet(write_snapshot(released[0].unionByName(released[1]), target("released_holds")))
