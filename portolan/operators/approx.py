"""Approximate distinct counts for dashboards (HyperLogLog++ sketches, relative standard
error ``RSD``), computed with one partial aggregation per fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the sketches: 1% keeps estimates well inside 5%.
RSD = 0.01


def approx_ship_activity(ship: DataFrame, ticket: DataFrame, shipmanifest: DataFrame,
                         shipincruise: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per ship: estimated distinct cruises, bookings (tickets plus manifests) and clients."""
    cruises = shipincruise.groupBy("shipid").agg(F.approx_count_distinct("cruiseid", rsd).alias("c"))
    bookings = (ticket.select("shipid", F.lit("t").alias("k"), F.col("ticketid").alias("id"), "clientid")
                .unionByName(shipmanifest.select("shipid", F.lit("m").alias("k"),
                                                 F.col("manifestid").alias("id"), "clientid")))
    per = bookings.groupBy("shipid").agg(
        F.approx_count_distinct(F.when(F.col("k") == "t", F.col("id")), rsd).alias("t"),
        F.approx_count_distinct(F.when(F.col("k") == "m", F.col("id")), rsd).alias("m"),
        F.approx_count_distinct("clientid", rsd).alias("cl"))
    return (ship.select("shipid").join(cruises, "shipid", "left").join(per, "shipid", "left")
            .select("shipid", F.coalesce("c", F.lit(0)).cast("double").alias("cruises_est"),
                    (F.coalesce("t", F.lit(0)) + F.coalesce("m", F.lit(0))).cast("double").alias("bookings_est"),
                    F.coalesce("cl", F.lit(0)).cast("double").alias("clients_est")))


def approx_cruise_clients(ticket: DataFrame, shipmanifest: DataFrame, portincruise: DataFrame,
                          cruise: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per cruise: estimated distinct paying clients, crediting a booking to the cruise of
    its first stop."""
    paid = (ticket.filter(F.col("paymentdate").isNotNull()).select("clientid", "fromport")
            .unionByName(shipmanifest.filter(F.col("paymentdate").isNotNull()).select("clientid", "fromport")))
    stops = (portincruise.join(cruise.select("cruiseid"), "cruiseid", "left_semi")
             .select(F.col("numberincruise").alias("fromport"), "cruiseid"))
    # Over bookings sorted by cruise a task holds one sketch at a time, instead of one for every cruise.
    of_cruise = Window.partitionBy("cruiseid")
    return (paid.join(stops, "fromport", "inner")
            .select("cruiseid", F.approx_count_distinct("clientid", rsd).over(of_cruise).cast("double").alias("clients_est"),
                    F.row_number().over(of_cruise.orderBy("clientid")).alias("_row"))
            .filter("_row = 1").drop("_row"))
