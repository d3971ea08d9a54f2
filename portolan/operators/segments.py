"""Capacity on segments instead of single legs.

A span covers the legs with dense ordinal in ``(lo, hi]``.  Within one resource (a cabin, or
a ship for freight) the bookings and requests cut the ordinal line at their ``lo`` and ``hi``
only, so between two consecutive cut points every count, load and visibility is the same:
a *segment*.  Expanding spans to the segments of their resource instead of to legs bounds
the rows by the bookings of that resource a span crosses, not by the stops it crosses.  A
span from one end of the timetable to the other would otherwise become millions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.legs import StopIndex
from portolan.session import cut_lineage

# Consecutive stops that a segment meets as one row.
BLOCK_STOPS = 1024


def load_profile(booked: DataFrame, amounts: dict[str, Column], key: list[str], points: DataFrame | None = None) -> DataFrame:
    """Load of every segment of every resource: ``key..., seg, lo, hi``, the ``amounts`` and the
    number of ``bookings`` that cover it.

    A booking adds its amounts where it begins and takes them off where it ends, so a segment's
    load is a running sum and no booking is spread over what it covers.  The spans in ``points``
    cut segments too but weigh nothing.  The last cut point of a resource has no ``hi``."""
    names = [*amounts, "bookings"]
    ends = lambda df, weights, sign: df.filter("hi > lo").select(*key, F.explode(F.array(
        F.struct(F.col("lo").alias("p"), F.lit(sign).alias("sign")), F.struct(F.col("hi").alias("p"), F.lit(-sign).alias("sign")))).alias("end"),
        *[w.alias(n) for n, w in weights.items()])
    changes = ends(booked, {**amounts, "bookings": F.lit(1)}, 1)
    if points is not None:
        changes = changes.unionByName(ends(points, {}, 0), allowMissingColumns=True)
    # Dealt by the key alone, so that the sums and the running sums need no shuffle of their own.
    changes = changes.repartition(*key).groupBy(*key, F.col("end.p").alias("lo")).agg(*[F.coalesce(F.sum(F.col(n) * F.col("end.sign")), F.lit(0)).alias(n) for n in names])
    order = Window.partitionBy(*key).orderBy("lo")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(*key, (F.row_number().over(order) - 1).cast("long").alias("seg"), "lo", F.lead("lo").over(order).alias("hi"),
                          *[F.sum(n).over(so_far).alias(n) for n in names])


def legs_of(segments: DataFrame, stops: StopIndex) -> DataFrame:
    """One row for each leg of segments with ``lo`` and ``hi``; adds ``leg``.

    Segments meet the stops in blocks and take their part of each, so a shuffle moves a row for
    every block of stops, not for every leg.  The number of tasks is fixed, as their input is
    small against what they make of it.  Segments that cover the same part of a block come out
    one after the other, so a file of them repeats itself and stays small."""
    block = lambda at: F.floor(at / F.lit(BLOCK_STOPS)).cast("long")
    blocks = (stops.stops.filter(F.col("ordinal").isNotNull()).groupBy(block(F.col("ordinal") - 1).alias("_block"))
              .agg(F.array_sort(F.collect_list(F.struct("ordinal", "numberincruise")))["numberincruise"].alias("_legs")))
    tasks = max(1, int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200"))
    begin = F.greatest(F.col("lo") - F.col("_block") * BLOCK_STOPS, F.lit(0)).cast("int")
    end = F.least(F.col("hi") - F.col("_block") * BLOCK_STOPS, F.lit(BLOCK_STOPS)).cast("int")
    pieces = (segments.filter("hi > lo").withColumn("_block", F.explode(F.sequence(block(F.col("lo")), block(F.col("hi") - 1))))
              .repartition(tasks, "_block"))
    # Spark drops a plain sort before a join, but not the order of a numbering.
    pieces = pieces.withColumn("_nth", F.row_number().over(Window.partitionBy("_block").orderBy(begin, end))).filter("_nth > 0").drop("_nth")
    return pieces.join(blocks, "_block").withColumn("leg", F.explode(F.slice("_legs", begin + 1, end - begin))).drop("_block", "_legs")


def peaks(spans: DataFrame, profile: DataFrame, key: list[str], measures: list[str]) -> DataFrame:
    """Largest value of each measure over each span: ``request_seq`` and the measures.

    The profile's maxima over 1, 2, 4, ... segments are tabled once.  Two of them, which may
    overlap, cover any span, so a span costs two lookups however long it is.  The ends of the
    spans must be cut points of the profile."""
    at = lambda bound: profile.select(*key, F.col("lo").alias(bound), F.col("seg").alias(f"_{bound}"))
    placed = spans.filter("hi > lo").select("request_seq", *key, "lo", "hi").join(at("lo"), [*key, "lo"]).join(at("hi"), [*key, "hi"])
    placed = cut_lineage(placed.select("request_seq", *key, "_lo", "_hi", (F.length(F.bin(F.col("_hi") - F.col("_lo"))) - 1).alias("size")))
    largest = placed.agg(F.max("size")).first()[0]
    order, table = Window.partitionBy(*key).orderBy("seg"), profile.withColumns({f"{m}_0": F.col(m) for m in measures})
    for size in range(largest or 0):
        table = table.withColumns({f"{m}_{size + 1}": F.greatest(f"{m}_{size}", F.lead(f"{m}_{size}", 1 << size).over(order)) for m in measures})
    sizes = F.array(*[F.struct(F.lit(k).alias("size"), *[F.col(f"{m}_{k}").alias(m) for m in measures]) for k in range((largest or 0) + 1)])
    table = table.select(*key, "seg", F.explode(sizes).alias("over")).select(*key, "seg", "over.*")
    begins = F.array_distinct(F.array(F.col("_lo"), F.col("_hi") - F.expr("shiftleft(1L, size)")))
    return (placed.select("request_seq", *key, "size", F.explode(begins).alias("seg")).join(table, [*key, "seg", "size"])
            .groupBy("request_seq").agg(*[F.max(m).alias(m) for m in measures]))


def next_full(load: Column, room: Column, key: list[str], at: str = "lo") -> Column:
    """Where (by the column ``at``) the next segment lies, this one included, on which the load has
    reached the room."""
    # Backwards, as a frame that runs to the end is computed anew for every row.
    ahead = Window.partitionBy(*key).orderBy(F.desc("lo")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.min(F.when(load >= room, F.col(at))).over(ahead)


def covered_segments(spans: DataFrame, index: DataFrame, key: list[str], last: Column | None = None) -> DataFrame:
    """One row per (span, segment it covers); adds ``seg``, and ``head`` for the first of a span.

    ``last`` names a segment after which nothing of a span matters, by columns of the span and of
    the row of ``index`` where it begins."""
    lo = index.withColumnsRenamed({"p": "lo", "seg": "_slo"})
    hi = index.select(*key, F.col("p").alias("hi"), F.col("seg").alias("_shi"))
    end = F.col("_shi") - 1 if last is None else F.least(F.col("_shi") - 1, last)
    return (spans.filter(F.col("hi") > F.col("lo"))
            .join(lo, [*key, "lo"], "inner").join(hi, [*key, "hi"], "inner")
            .withColumn("seg", F.explode(F.sequence(F.col("_slo"), end)))
            .withColumn("head", F.col("seg") == F.col("_slo")).drop("_slo", "_shi"))


def first_leg_of(found: DataFrame, stops: StopIndex, at: str) -> DataFrame:
    """Replace the start of a segment in the column ``at`` by the stop id of its first leg."""
    ords = stops.stops.select((F.col("ordinal") - 1).alias(at), F.col("numberincruise").alias("_leg"))
    return found.join(ords, at).drop(at).withColumnRenamed("_leg", at)
