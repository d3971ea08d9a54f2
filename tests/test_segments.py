"""Loads are found per segment; legs appear only where a result lists them."""

from __future__ import annotations

from itertools import groupby

from portolan.operators import approx
from portolan.operators.legs import stop_index
from portolan.operators.segments import BLOCK_STOPS, legs_of
from portolan.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_legs_are_not_shuffled(spark):
    stops = stop_index(spark.range(3 * BLOCK_STOPS).selectExpr("id * 2 as numberincruise", "id div 5 as cruiseid", "id as portid"))
    spans = [(0, 1), (5, 5), (BLOCK_STOPS - 1, BLOCK_STOPS + 1), (BLOCK_STOPS, 2 * BLOCK_STOPS), (7, 3 * BLOCK_STOPS)]
    segments = spark.createDataFrame(spans, "lo long, hi long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        legs = legs_of(segments, stops)
        plan = _plan(legs)
        found = sorted(tuple(r) for r in legs.select("lo", "hi", "leg").collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == sorted((lo, hi, 2 * i) for lo, hi in spans for i in range(lo, hi))
    assert plan.index("Generate") < plan.index("Exchange")


def test_equal_parts_of_a_block_are_listed_together(spark):
    stops = stop_index(spark.range(2 * BLOCK_STOPS).selectExpr("id as numberincruise", "id div 5 as cruiseid", "id as portid"))
    segments = spark.range(60, numPartitions=6).selectExpr("id % 3 as lo", "10 + id % 3 as hi")
    rows = [r["lo"] for r in legs_of(segments, stops).collect()]
    assert sorted(lo for lo, _ in groupby(rows)) == [0, 1, 2]


def test_copies_of_calls_are_sorted_out_once(spark, sf_small):
    assert "booking_request.parquet" not in _plan(jobs.quote_manifests(spark, sf_small))


def test_one_sketch_at_a_time(spark):
    bookings = spark.range(6000).selectExpr("id as clientid", "id % 2000 as fromport", "1 as paymentdate")
    stops = spark.range(2000).selectExpr("id as numberincruise", "id as cruiseid")
    counted = approx.approx_cruise_clients(bookings, bookings, stops, stops)
    assert [tuple(r) for r in counted.groupBy("clients_est").count().collect()] == [(3.0, 2000)]
    # A hash aggregate would hold a sketch for each cruise.
    assert "HashAggregate" not in _plan(counted)


def test_next_full_leg_takes_one_pass(spark, sf_small):
    assert "unboundedfollowing" not in _plan(jobs.quote_tickets(spark, sf_small)).lower()
