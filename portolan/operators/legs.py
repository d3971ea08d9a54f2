"""Stops, spans and legs.

A booking span ``[fromport, toport)`` counts **stop ids** (``portincruise.numberincruise``),
not port ids, and its legs are the existing stop ids ``s`` with ``fromport <= s < toport``,
whichever cruise they belong to.  Stop ids are sparse, so a span is first turned into a
range of dense stop ordinals; its legs are then an equi-join on the ordinal, never a
range join.

Dense ordinals without a global sort: ids are cut into at most ``BUCKETS`` equal-width id
ranges, rows are numbered inside their range (a window partitioned by range), and the count
of stops before each range is a prefix sum over at most ``BUCKETS`` rows, small enough to
broadcast by construction.  The same pass ranks arbitrary span endpoints ("stops below x"),
including ids that are not stops; endpoint values are deduplicated first, so a popular stop
costs one row however many bookings name it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.session import cut_lineage

# Upper bound on the number of id ranges; bounds the prefix-sum table (and its broadcast).
BUCKETS = 1 << 14


@dataclass
class Buckets:
    """Equal-width id ranges covering ``[lo, hi]``; values outside clamp to the end ranges."""

    lo: int
    hi: int

    @property
    def width(self) -> int:
        return max(1, -(-(self.hi - self.lo + 1) // BUCKETS))

    def of(self, v: Column) -> Column:
        last = (self.hi - self.lo) // self.width
        raw = F.floor((v - F.lit(self.lo)) / F.lit(self.width))
        return F.least(F.greatest(raw, F.lit(0)), F.lit(last)).cast("long")


def _bounds(df: DataFrame, col: str) -> Buckets | None:
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return Buckets(int(row["lo"]), int(row["hi"]))


def _ranked(rows: DataFrame, buckets: Buckets) -> DataFrame:
    """Rank ``rows`` (``v``, ``is_stop`` and any payload) by ``v``.

    Adds ``rank``: for a stop row its 1-based ordinal among stops, for a value row the number
    of stops with a smaller ``v``.  Also adds ``next_<column>`` for the following row, which
    for a value row is the stop with the same id when there is one.
    """
    payload = rows.columns
    rows = rows.withColumn("bucket", buckets.of(F.col("v")))
    per_bucket = rows.groupBy("bucket").agg(F.sum("is_stop").alias("n"))
    offsets = per_bucket.select(
        "bucket",
        F.coalesce(F.sum("n").over(Window.orderBy("bucket")
                                   .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"))
    order = Window.partitionBy("bucket").orderBy("v", "is_stop")
    ranked = rows.withColumn("running", F.sum("is_stop").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    for c in payload:
        ranked = ranked.withColumn(f"next_{c}", F.lead(c).over(order))
    return (ranked.join(F.broadcast(offsets), "bucket", "inner")
            .withColumn("rank", (F.col("offset") + F.col("running")).cast("long"))
            .drop("offset", "running", "bucket"))


@dataclass
class StopIndex:
    """Every stop with its dense global ordinal and in-cruise position."""

    stops: DataFrame  # numberincruise, cruiseid, portid, ordinal, position
    buckets: Buckets | None


def stop_index(portincruise: DataFrame, materialize: bool = True) -> StopIndex:
    """Number the stops once; with ``materialize`` the result is checkpointed so the many
    plans that use it read it instead of recomputing it."""
    stops = portincruise.select("numberincruise", "cruiseid", "portid")
    buckets = _bounds(stops, "numberincruise")
    in_cruise = Window.partitionBy("cruiseid").orderBy("numberincruise")
    positioned = stops.withColumn("position", F.row_number().over(in_cruise).cast("long"))
    cols = ["numberincruise", "cruiseid", "portid", "ordinal", "position"]
    if buckets is None:
        result = positioned.withColumn("ordinal", F.lit(None).cast("long")).select(*cols)
    else:
        ranked = _ranked(positioned.filter(F.col("numberincruise").isNotNull())
                         .select(F.col("numberincruise").alias("v"), F.lit(1).alias("is_stop"),
                                 "cruiseid", "portid", "position"), buckets)
        result = ranked.select(F.col("v").alias("numberincruise"), "cruiseid", "portid",
                               F.col("rank").alias("ordinal"), "position")
        nulls = (positioned.filter(F.col("numberincruise").isNull())
                 .withColumn("ordinal", F.lit(None).cast("long")).select(*cols))
        result = result.unionByName(nulls)
    return StopIndex(cut_lineage(result) if materialize else result, buckets)


def stop_ordinals(portincruise: DataFrame) -> DataFrame:
    """Every stop with its dense global ordinal and its 1-based position in its cruise.

    Columns: numberincruise, cruiseid, portid, ordinal, position.
    """
    return stop_index(portincruise, materialize=False).stops


def endpoint_ranks(index: StopIndex, values: DataFrame) -> DataFrame:
    """For distinct endpoint values ``v``: ``below`` (stops with a smaller id) and, when ``v``
    is itself a stop, its cruise and position.  Columns: v, below, cruiseid, position."""
    vals = values.select(F.col("v").cast("long").alias("v")).filter(F.col("v").isNotNull()).distinct()
    if index.buckets is None:
        return vals.select("v", F.lit(0).cast("long").alias("below"),
                           F.lit(None).cast("long").alias("cruiseid"),
                           F.lit(None).cast("long").alias("position"))
    stops = index.stops.filter(F.col("ordinal").isNotNull()).select(
        F.col("numberincruise").alias("v"), F.lit(1).alias("is_stop"), "cruiseid", "position")
    rows = stops.unionByName(vals.select("v", F.lit(0).alias("is_stop"),
                                         F.lit(None).cast("long").alias("cruiseid"),
                                         F.lit(None).cast("long").alias("position")))
    ranked = _ranked(rows, index.buckets).filter(F.col("is_stop") == 0)
    exact = F.coalesce((F.col("next_v") == F.col("v")) & (F.col("next_is_stop") == 1), F.lit(False))
    return ranked.select("v", F.col("rank").alias("below"),
                         F.when(exact, F.col("next_cruiseid")).alias("cruiseid"),
                         F.when(exact, F.col("next_position")).alias("position"))


def span_bounds(spans: DataFrame, index: StopIndex, from_col: str = "fromport",
                to_col: str = "toport", departures: DataFrame | None = None,
                fees: DataFrame | None = None) -> DataFrame:
    """Add the dense-ordinal bounds of each span and the cruises of its end stops.

    Adds ``lo`` and ``hi`` (the span's legs are the stops with ordinal in ``(lo, hi]``),
    ``legs`` (0 when the span is empty or reversed), ``from_cruise``/``to_cruise`` and
    ``from_position``/``to_position`` (NULL when the endpoint is not a stop).

    What is known of the end stops joins them before they meet the spans, which are many more:
    ``departures`` (cruiseid, depdate) adds ``departure`` of the origin cruise, ``fees``
    (numberincruise, fee) adds ``fee_from`` and ``fee_to``.
    """
    values = (spans.select(F.col(from_col).alias("v"))
              .unionByName(spans.select(F.col(to_col).alias("v"))))
    ranks = endpoint_ranks(index, values)
    f = ranks.select(F.col("v").alias("_f"), F.col("below").alias("lo"),
                     F.col("cruiseid").alias("from_cruise"),
                     F.col("position").alias("from_position"))
    t = ranks.select(F.col("v").alias("_t"), F.col("below").alias("hi"),
                     F.col("cruiseid").alias("to_cruise"),
                     F.col("position").alias("to_position"))
    if departures is not None:
        f = f.join(departures.select(F.col("cruiseid").alias("from_cruise"), F.col("depdate").alias("departure")), "from_cruise", "left")
    if fees is not None:
        f = f.join(fees.select(F.col("numberincruise").alias("_f"), F.col("fee").alias("fee_from")), "_f", "left")
        t = t.join(fees.select(F.col("numberincruise").alias("_t"), F.col("fee").alias("fee_to")), "_t", "left")
    out = (spans.join(f, F.col(from_col) == F.col("_f"), "left")
           .join(t, F.col(to_col) == F.col("_t"), "left").drop("_f", "_t"))
    has_legs = (F.col(from_col) < F.col(to_col)) & (F.col("hi") > F.col("lo"))
    return out.withColumn("legs", F.when(has_legs, F.col("hi") - F.col("lo"))
                          .otherwise(F.lit(0)).cast("long"))


def expand_legs(bounded: DataFrame, index: StopIndex, same_cruise: bool = False) -> DataFrame:
    """One row per (span, leg) for spans carrying ``lo``/``hi`` from :func:`span_bounds`.

    Adds ``leg`` (the stop id) and ``leg_cruise``.  With ``same_cruise`` only the stops of
    the origin cruise (``from_cruise``) count as legs; they are taken from the list of that
    cruise's stops, so a span that runs past its cruise costs no more than these.
    """
    if same_cruise:
        listed = (index.stops.groupBy(F.col("cruiseid").alias("from_cruise"))
                  .agg(F.array_sort(F.collect_list(F.struct("position", "numberincruise")))["numberincruise"].alias("_stops")))
        own = F.slice("_stops", F.col("from_position").cast("int"), F.size("_stops"))
        start = bounded.filter(F.col("from_position").isNotNull() & (F.col("fromport") < F.col("toport")))
        return (start.join(listed, "from_cruise", "inner").withColumn("leg", F.explode(own))
                .filter(F.col("leg") < F.col("toport")).withColumn("leg_cruise", F.col("from_cruise")).drop("_stops"))
    ords = index.stops.filter(F.col("ordinal").isNotNull()).select(
        F.col("ordinal").alias("_ord"), F.col("numberincruise").alias("leg"),
        F.col("cruiseid").alias("leg_cruise"))
    exploded = (bounded.filter(F.col("legs") > 0)
                .withColumn("_ord", F.explode(F.sequence(F.col("lo") + 1, F.col("hi")))))
    return exploded.join(ords, "_ord", "inner").drop("_ord")


def route_legs(requests: DataFrame, portincruise: DataFrame, cruise: DataFrame) -> DataFrame:
    """Per distinct request: leg count, first and last leg, origin cruise and departure.

    Columns: request_seq, legs, first_leg, last_leg, origin_cruise, departure.
    """
    index = stop_index(portincruise)
    spans = requests.select("request_seq", "fromport", "toport").dropDuplicates(["request_seq"])
    bounded = span_bounds(spans, index)
    ends = index.stops.filter(F.col("ordinal").isNotNull()).select(
        F.col("ordinal").alias("_o"), F.col("numberincruise").alias("_s"))
    first = ends.select(F.col("_o").alias("_fo"), F.col("_s").alias("first_leg"))
    lastl = ends.select(F.col("_o").alias("_lo"), F.col("_s").alias("last_leg"))
    with_ends = (bounded
                 .withColumn("_fo", F.when(F.col("legs") > 0, F.col("lo") + 1))
                 .withColumn("_lo", F.when(F.col("legs") > 0, F.col("hi")))
                 .join(first, "_fo", "left").join(lastl, "_lo", "left"))
    dep = cruise.select(F.col("cruiseid").alias("from_cruise"), F.col("depdate").alias("departure"),
                        F.lit(True).alias("_known"))
    return (with_ends.join(dep, "from_cruise", "left")
            .select("request_seq", "legs", "first_leg", "last_leg",
                    F.when(F.col("_known"), F.col("from_cruise")).alias("origin_cruise"),
                    "departure"))


def dense_ranks(values: DataFrame, col: str) -> DataFrame:
    """1-based dense rank of every distinct non-NULL value of ``col``, by the same bucketed
    prefix sums (no global sort).  Columns: ``col``, rank."""
    v = values.select(F.col(col).cast("long").alias("v")).filter(F.col("v").isNotNull()).distinct()
    buckets = _bounds(v, "v")
    if buckets is None:
        return v.select(F.col("v").alias(col), F.lit(None).cast("long").alias("rank"))
    return (_ranked(v.select("v", F.lit(1).alias("is_stop")), buckets)
            .select(F.col("v").alias(col), "rank"))


def running_totals(rows: DataFrame, col: str, amount: str) -> DataFrame:
    """Sum of ``amount`` over all rows up to each value of ``col`` (one row a value), by the same
    bucketed prefix sums.  NULL values are left out.  Columns: v, n (the row's own), total."""
    values = rows.filter(F.col(col).isNotNull()).select(F.col(col).cast("long").alias("v"), F.col(amount).alias("is_stop"), F.col(amount).alias("n"))
    buckets = _bounds(values, "v")
    if buckets is None:
        return values.select("v", "n", F.col("n").alias("total"))
    return _ranked(values, buckets).select("v", "n", F.col("rank").alias("total"))
