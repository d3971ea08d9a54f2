"""Streams give the same result as one pass over all rows in arrival order, however the
rows are split into micro-batches, and a replayed batch changes nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

import serial_booking as serial
from portolan.operators import booking
from portolan.plans import jobs
from portolan.sources.tables import read_tables
from portolan.streaming import streams
from portolan.streaming.batches import BatchLog


def _split(src: str, table: str, parts: int) -> str:
    """Copy a stored table into ``parts`` files, in stored order, for a file stream."""
    folder = tempfile.mkdtemp(prefix=f"stream-{table}-")
    data = pq.read_table(f"{src}/{table}.parquet")
    step = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), f"{folder}/part-{i:04d}.parquet")
        os.utime(f"{folder}/part-{i:04d}.parquet", (1_000_000 + i, 1_000_000 + i))
    return folder


def _run(spark, folder, table, make_handler):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="stream-out-"))
    checkpoint = tempfile.mkdtemp(prefix="stream-ck-")
    streams.run_until_caught_up(streams.file_stream(spark, folder, table), make_handler(log), checkpoint)
    return log


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_ticket_stream_matches_serial_model_in_arrival_order(spark, small):
    db = read_tables(spark, small)
    fl = booking.fleet(db)
    folder = _split(small, "booking_request", 4)
    log = _run(spark, folder, "booking_request",
               lambda log: streams.ticket_booking_handler(spark, log, fl, db["ticket"], db["client"]))
    assert len(log.committed()) == 4
    got = {r["request_seq"]: (r["status"], r["reason"], r["legs"], r["first_full_leg"], r["price"])
           for r in log.read("outcomes", streams.TICKET_OUTCOME_SCHEMA).collect()}
    want = serial.buy_tickets(serial.Tables(small, arrival_order=True))
    assert got == want


def test_manifest_stream_matches_serial_model_in_arrival_order(spark, small):
    db = read_tables(spark, small)
    fl = booking.fleet(db)
    folder = _split(small, "booking_request", 3)
    log = _run(spark, folder, "booking_request",
               lambda log: streams.manifest_booking_handler(spark, log, fl, db["shipmanifest"],
                                                            db["client"], db["cargo"]))
    rows = log.read("outcomes", streams.MANIFEST_OUTCOME_SCHEMA).collect()
    got = {r["request_seq"]: ((r["status"], r["reason"]) if r["status"] != "accepted"
                              else (r["status"], r["reason"], r["accepted_weight"], r["price"]))
           for r in rows}
    want = serial.buy_manifests(serial.Tables(small, arrival_order=True))
    assert got == want
    ids = [r["manifestid"] for r in rows if r["manifestid"] is not None]
    assert len(ids) == len(set(ids))


def _intake(spark, folder):
    log = _run(spark, folder, "booking_request", lambda log: streams.request_intake_handler(spark, log))
    return {tuple(r) for r in streams.request_intake_result(log).collect()}


def test_request_intake_independent_of_batches(spark, small):
    one = _intake(spark, _split(small, "booking_request", 1))
    five = _intake(spark, _split(small, "booking_request", 5))
    assert one == five
    rows = pq.read_table(f"{small}/booking_request.parquet").to_pylist()
    seen, latest, expected = {}, None, {}
    for r in rows:
        if r["request_seq"] not in seen:
            late = latest is not None and (latest - r["received_at"]).total_seconds() > 3600
            seen[r["request_seq"]] = late
        latest = r["received_at"] if latest is None else max(latest, r["received_at"])
    got = {row[0]: row[3] for row in one}
    assert got == seen


def test_assignment_stream_independent_of_batches(spark, small):
    db = read_tables(spark, small, ["cruise", "ship", "captain"])

    def outcomes(parts):
        log = _run(spark, _split(small, "shipincruise", parts), "shipincruise",
                   lambda log: streams.assignment_handler(spark, log, db["cruise"], db["ship"], db["captain"]))
        return sorted(tuple(r) for r in log.read("outcomes", streams.ASSIGNMENT_OUTCOME).collect())

    one, three = outcomes(1), outcomes(3)
    assert one == three
    assert [r[0] for r in one] == list(range(1, len(one) + 1))


def test_replayed_batch_is_ignored(spark, small):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="stream-out-"))
    df = spark.range(3).withColumnRenamed("id", "request_seq")
    log.write(0, {"seen": df})
    log.write(0, {"seen": df})
    assert log.read("seen", "request_seq bigint").count() == 3


def test_state_of_many_batches_stays_in_few_folders(spark, tmp_path):
    for batch in range(30):
        # A new log for every batch, as after a restart; every third batch is delivered again.
        for _ in range(1 + (batch % 3 == 0)):
            BatchLog(spark, f"{tmp_path}/log", merged_folders=3).write(batch, {"seen": spark.range(batch, batch + 1, 1, 1)})
        log = BatchLog(spark, f"{tmp_path}/log")
        assert len(log._state(before=batch + 1)) <= 6
    assert sorted(r.id for r in log.read("seen", "id bigint").collect()) == list(range(30))
    assert sorted(r.id for r in log.read("seen", "id bigint", before=11).collect()) == list(range(11))


def test_restart_continues_without_loss_or_repeats(spark, small):
    """Stop after half the files, add the rest, restart from the same checkpoint."""
    db = read_tables(spark, small)
    fl = booking.fleet(db)
    parts = _split(small, "booking_request", 4)
    folder = tempfile.mkdtemp(prefix="stream-restart-")
    log = BatchLog(spark, tempfile.mkdtemp(prefix="stream-out-"))
    checkpoint = tempfile.mkdtemp(prefix="stream-ck-")

    def run():
        streams.run_until_caught_up(streams.file_stream(spark, folder, "booking_request"),
                                    streams.ticket_booking_handler(spark, log, fl, db["ticket"], db["client"]),
                                    checkpoint)

    for i in (0, 1):
        os.link(f"{parts}/part-{i:04d}.parquet", f"{folder}/part-{i:04d}.parquet")
    run()
    for i in (2, 3):
        os.link(f"{parts}/part-{i:04d}.parquet", f"{folder}/part-{i:04d}.parquet")
    run()
    assert len(log.committed()) == 4
    rows = log.read("outcomes", streams.TICKET_OUTCOME_SCHEMA).collect()
    got = {r["request_seq"]: (r["status"], r["reason"], r["legs"], r["first_full_leg"], r["price"])
           for r in rows}
    assert len(rows) == len(got)
    assert got == serial.buy_tickets(serial.Tables(small, arrival_order=True))


def test_small_files_share_a_batch(spark, small, tmp_path):
    parts = _split(small, "booking_request", 5)
    os.symlink(parts, f"{tmp_path}/booking_request.parquet")
    found = jobs.request_stream_ingest(spark, str(tmp_path), state_dir=f"{tmp_path}/state")
    assert len(BatchLog(spark, f"{tmp_path}/state/output").committed()) == 1
    assert found.count() == read_tables(spark, small)["booking_request"].select("request_seq").distinct().count()
