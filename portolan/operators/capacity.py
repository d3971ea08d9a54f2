"""How full the fleet sails, and the release of holds that no longer keep a place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.columns import HOLD_GRACE_DAYS
from portolan.operators.booking import WEIGHT, manifest_weight

LOADS = {"seats_paid": "long", "seats_held": "long", "weight_paid": WEIGHT, "weight_held": WEIGHT}


def ship_utilisation(cabin_rates: DataFrame, ship: DataFrame, shipincruise: DataFrame, portincruise: DataFrame,
                     ticket: DataFrame, shipmanifest: DataFrame) -> DataFrame:
    """Seats and tonnage sold on every leg that a ship sails, paid and held, and their shares.

    A booking adds its load at its first stop and takes it off at its last one; the load of a
    leg is the running sum along the ship's stops.  The changes are summed per stop first, so
    the work is linear in the bookings and the sort holds at most one row per stop of a ship.
    Shares are NULL where the ship has no known seats or tonnage, and exceed 1 if oversold.
    """
    none = F.lit(0).cast(WEIGHT)
    booked = (ticket.select("shipid", "fromport", "toport", "paymentdate", F.lit(1).alias("seats"), none.alias("weight"))
              .unionByName(shipmanifest.select("shipid", "fromport", "toport", "paymentdate", F.lit(0).alias("seats"),
                                               manifest_weight(F.col("items")).alias("weight")))
              .filter("fromport < toport"))
    ends = booked.select("shipid", "paymentdate", "seats", "weight", F.explode(F.array(
        F.struct(F.col("fromport").alias("stop"), F.lit(1).alias("sign")),
        F.struct(F.col("toport").alias("stop"), F.lit(-1).alias("sign")))).alias("end"))
    paid = F.col("paymentdate").isNotNull()
    changes = ends.groupBy("shipid", F.col("end.stop").alias("leg")).agg(*(
        F.sum(F.when(paid if state == "paid" else ~paid, F.col(what) * F.col("end.sign")).otherwise(0))
        .cast(LOADS[f"{what}_{state}"]).alias(f"{what}_{state}")
        for what in ("seats", "weight") for state in ("paid", "held")))

    last = portincruise.groupBy("cruiseid").agg(F.max("numberincruise").alias("last"))
    stops = (portincruise.join(last, "cruiseid").filter("numberincruise < last")
             .select("cruiseid", F.col("numberincruise").alias("leg")).distinct())
    sailed = shipincruise.select("cruiseid", "shipid").distinct().join(stops, "cruiseid")
    along = Window.partitionBy("shipid").orderBy("leg").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    loads = (sailed.unionByName(changes, allowMissingColumns=True)
             .withColumns({name: F.coalesce(F.sum(name).over(along), F.lit(0)).cast(kind) for name, kind in LOADS.items()})
             .filter("cruiseid is not null"))

    seats = cabin_rates.groupBy("shipid").agg(F.sum("seats").cast("long").alias("seats"))
    full = loads.join(ship.select("shipid", "tonnage"), "shipid").join(seats, "shipid", "left").fillna(0, ["seats"])
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return full.select("cruiseid", "shipid", "leg", "seats", "seats_paid", "seats_held", "tonnage", "weight_paid", "weight_held",
                       share("seats_paid", "seats").alias("seats_paid_share"),
                       share("seats_held", "seats").alias("seats_held_share"),
                       share("weight_paid", "tonnage").alias("tonnage_paid_share"),
                       share("weight_held", "tonnage").alias("tonnage_held_share"))


def with_expiry(bookings: DataFrame, portincruise: DataFrame, cruise: DataFrame, as_of: str) -> DataFrame:
    """Add ``departure`` and ``expired`` to stored bookings.

    A hold (an unpaid booking) has expired once a client who pays on ``as_of`` would be booked
    as if it did not exist, which is later than a week before departure.  Paid bookings never
    expire, nor do holds whose stop or cruise is unknown.
    """
    departures = (portincruise.join(cruise, "cruiseid")
                  .select(F.col("numberincruise").alias("fromport"), F.col("depdate").alias("departure")))
    late = F.date_add(F.lit(as_of).cast("date"), HOLD_GRACE_DAYS) > F.col("departure")
    return (bookings.join(departures, "fromport", "left")
            .withColumn("expired", F.col("paymentdate").isNull() & F.coalesce(late, F.lit(False))))
