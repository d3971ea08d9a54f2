"""Streaming versions of validation, booking and request intake.

Rows arrive from a file stream in stored order.  Each micro-batch is handled with the same
set-wise operators as the batch jobs, against the state left by earlier micro-batches (the
accepted assignments, the growing ledgers, the calls already seen), which is read back from
committed batch outputs (:class:`~portolan.streaming.batches.BatchLog`).  Decisions of
earlier batches are final, so the combined result equals one run over all rows in arrival
order, whatever the batch boundaries, retries or restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.operators import admission, booking, inserts
from portolan.operators.legs import dense_ranks
from portolan.session import cut_lineage
from portolan.sources.requests import malformed
from portolan.sources.schemas import STORED_SCHEMAS
from portolan.streaming.batches import BatchLog

# Arrival order inside a batch as one sortable number: file, then row.  Batches need no number
# of their own, as decisions of earlier ones are final.
_ROW_BITS = 40


def file_stream(spark: SparkSession, source: str, table: str, max_files: int = 1,
                max_bytes: int | None = None) -> DataFrame:
    """A stream of one stored table's files (``source`` is a folder or glob) with each row's
    file and row number, which give stored order.  A micro-batch takes ``max_files`` files or, if
    given, as many as fit in ``max_bytes``."""
    limit = ("maxBytesPerTrigger", max_bytes) if max_bytes else ("maxFilesPerTrigger", max_files)
    return (spark.readStream.schema(STORED_SCHEMAS[table]).option(*limit)
            .parquet(source)
            .withColumn("_file", F.struct(F.col("_metadata.file_modification_time").alias("time"),
                                          F.col("_metadata.file_path").alias("path")))
            .withColumn("_row", F.col("_metadata.row_index")))


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def arrival_order(batch: DataFrame) -> DataFrame:
    """Add ``arrival``: a number increasing with the file's time, its path and the row."""
    files = batch.select("_file").distinct().withColumn(
        "_file_rank", F.dense_rank().over(Window.orderBy("_file")) - 1)
    return (batch.join(F.broadcast(files), "_file")
            .withColumn("arrival", F.shiftleft(F.col("_file_rank").cast("long"), _ROW_BITS) + F.col("_row"))
            .drop("_file_rank"))


def _first_deliveries(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The earliest delivery of each call in this batch that no earlier batch has seen."""
    firsts = batch.groupBy("request_seq").agg(F.min("arrival").alias("arrival"))
    return (batch.join(firsts, ["request_seq", "arrival"], "inner")
            .join(seen.select("request_seq"), "request_seq", "left_anti"))


# ---------------------------------------------------------------- request intake

DELIVERY_SCHEMA = ("request_seq bigint, copies bigint, arrival bigint, kind string, late boolean, "
                   "valid boolean, problem string")
MARK_SCHEMA = "max_received timestamp"
LATENESS = "INTERVAL 1 HOUR"


def _latest_before(batch: DataFrame, prior_max: Column) -> Column:
    """Largest ``received_at`` among rows stored before each row (earlier batches included).

    Within the batch a prefix maximum per block of 65,536 rows of a file, plus the maximum
    of the earlier blocks, keeps the window partitioned."""
    return F.greatest(F.col("_within"), F.col("_blocks"), prior_max)


def request_intake_handler(spark: SparkSession, log: BatchLog):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = arrival_order(batch)
        seen = log.read("deliveries", DELIVERY_SCHEMA, before=batch_id)
        marks = log.read("mark", MARK_SCHEMA, before=batch_id)
        prior_max = marks.agg(F.max("max_received")).first()[0]
        prior = F.lit(prior_max).cast("timestamp") if prior_max is not None else F.lit(None).cast("timestamp")
        block = F.floor(F.col("arrival") / F.lit(1 << 16))
        blocked = batch.withColumn("_block", block)
        block_max = blocked.groupBy("_block").agg(F.max("received_at").alias("_bmax"))
        earlier_blocks = block_max.select(
            "_block", F.max("_bmax").over(Window.orderBy("_block").rowsBetween(
                Window.unboundedPreceding, -1)).alias("_blocks"))
        within = Window.partitionBy("_block").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
        ordered = (blocked.withColumn("_within", F.max("received_at").over(within))
                   .join(earlier_blocks, "_block", "left"))
        ordered = ordered.withColumn("_latest", _latest_before(ordered, prior))
        copies = batch.groupBy("request_seq").agg(F.count(F.lit(1)).alias("copies"))
        firsts = _first_deliveries(ordered, seen)
        bad = malformed()
        new = (firsts.select(
            "request_seq", "arrival", "kind",
            F.coalesce(F.col("received_at") < F.col("_latest") - F.expr(LATENESS), F.lit(False)).alias("late"),
            (~bad).alias("valid"), F.when(bad, F.lit("malformed")).alias("problem")))
        deliveries = (copies.join(new, "request_seq", "left")
                      .select("request_seq", "copies", "arrival", "kind", "late", "valid", "problem"))
        first_rows = firsts.drop("_file", "_row", "_block", "_within", "_blocks", "_latest")
        log.write(batch_id, {
            "deliveries": deliveries,
            "mark": batch.agg(F.max("received_at").alias("max_received")),
            "ticket_requests": first_rows.filter(~bad & (F.col("kind") == "ticket"))
            .select(*booking.TICKET_COLUMNS),
            "manifest_requests": first_rows.filter(~bad & (F.col("kind") == "manifest"))
            .select(*booking.MANIFEST_COLUMNS),
            "quarantine": first_rows.filter(bad).drop("arrival"),
        })
    return handle


def request_intake_result(log: BatchLog) -> DataFrame:
    """One row per distinct call from its first delivery, with all deliveries counted."""
    d = log.read("deliveries", DELIVERY_SCHEMA)
    return d.groupBy("request_seq").agg(
        F.sum("copies").alias("copies"),
        F.min(F.when(F.col("arrival").isNotNull(),
                     F.struct("arrival", "kind", "late", "valid", "problem"))).alias("f")
    ).select("request_seq", "f.kind", F.col("copies").cast("long").alias("copies"), "f.late",
             "f.valid", "f.problem")


# ---------------------------------------------------------------- assignments

ASSIGNMENT_OUTCOME = ("position bigint, cruiseid bigint, shipid bigint, captainid bigint, "
                      "accepted boolean, reason string")


def assignment_handler(spark: SparkSession, log: BatchLog, cruise: DataFrame, ship: DataFrame,
                       captain: DataFrame):
    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = log.read("outcomes", ASSIGNMENT_OUTCOME, before=batch_id)
        offset = earlier.count()
        batch = arrival_order(batch)
        ranks = dense_ranks(batch.select("arrival"), "arrival").select(
            "arrival", (F.lit(offset) + F.col("rank")).alias("position"))
        incoming = batch.join(ranks, "arrival").select("position", "cruiseid", "shipid", "captainid")
        stored = earlier.filter("accepted").select("cruiseid", "shipid", "captainid")
        log.write(batch_id, {"outcomes": inserts.insert_assignments(stored, incoming, cruise, ship, captain)})
    return handle


# ---------------------------------------------------------------- bookings

TICKET_OUTCOME_SCHEMA = admission.TICKET_OUTCOME
SEEN_SCHEMA = "request_seq bigint"
TICKET_SCHEMA = STORED_SCHEMAS["ticket"]
MANIFEST_OUTCOME_SCHEMA = ("request_seq bigint, manifestid bigint, status string, reason string, "
                           "legs bigint, first_full_leg bigint, peak decimal(19,3), "
                           "accepted_weight decimal(19,3), skipped bigint, price decimal(8,2), "
                           "accepted_items array<boolean>")


def ticket_booking_handler(spark: SparkSession, log: BatchLog, fl: booking.Fleet, ticket: DataFrame,
                           client: DataFrame):
    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = log.read("seen", SEEN_SCHEMA, before=batch_id)
        firsts = _first_deliveries(arrival_order(batch), seen)
        requests = firsts.filter(F.col("kind") == "ticket").select(*booking.TICKET_COLUMNS, "arrival")
        accepted_before = log.read("accepted", TICKET_SCHEMA, before=batch_id)
        used = log.read("outcomes", TICKET_OUTCOME_SCHEMA, before=batch_id).select("ticketid")
        outcomes = cut_lineage(admission.buy_tickets(fl, requests, ticket.unionByName(accepted_before), client,
                                                     order="arrival", used_ids=used))
        log.write(batch_id, {"seen": firsts.select("request_seq"),
                             "outcomes": outcomes,
                             "accepted": admission.accepted_tickets(outcomes, requests)})
    return handle


def manifest_booking_handler(spark: SparkSession, log: BatchLog, fl: booking.Fleet,
                             shipmanifest: DataFrame, client: DataFrame, cargo: DataFrame):
    top = shipmanifest.agg(F.coalesce(F.max("manifestid"), F.lit(0))).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = log.read("seen", SEEN_SCHEMA, before=batch_id)
        firsts = _first_deliveries(arrival_order(batch), seen)
        requests = firsts.filter(F.col("kind") == "manifest").select(*booking.MANIFEST_COLUMNS, "arrival")
        earlier = log.read("outcomes", MANIFEST_OUTCOME_SCHEMA, before=batch_id)
        accepted_before = log.read("accepted", STORED_SCHEMAS["shipmanifest"], before=batch_id)
        outcomes = cut_lineage(admission.buy_manifests(fl, requests, shipmanifest.unionByName(accepted_before),
                                                       client, cargo, order="arrival",
                                                       id_base=int(top) + earlier.count()))
        log.write(batch_id, {"seen": firsts.select("request_seq"),
                             "outcomes": outcomes,
                             "accepted": admission.accepted_manifests(outcomes, requests)})
    return handle
