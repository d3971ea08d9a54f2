"""The six fleet reports.

Each report aggregates every fact table on its own key *before* joining it to the dimension
it describes, so no join multiplies bookings by assignments or stops.  The column names
are this library's; "profit" columns are revenue (no cost is subtracted), kept under the
names the business uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.columns import enum_is

AsOf = dt.date | str | None


def _as_of(as_of: AsOf):
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def ship_activity(ship: DataFrame, ticket: DataFrame, shipmanifest: DataFrame,
                  shipincruise: DataFrame, distinct_sums: bool = True) -> DataFrame:
    """Cruises, bookings and revenue for every ship (idle ships get zeros).

    ``bookings`` counts the ship's manifests, or its tickets when it has no manifests;
    ``revenue`` likewise sums manifest prices, else ticket prices.  With ``distinct_sums``
    (the established report) equal prices are summed once; ``False`` gives true totals.
    Unpaid bookings count.
    """
    rev = F.sum_distinct if distinct_sums else F.sum
    cruises = shipincruise.groupBy("shipid").agg(F.count_distinct("cruiseid").alias("cruises"))
    man = shipmanifest.groupBy("shipid").agg(F.count_distinct("manifestid").alias("_m"),
                                             rev("totalcost").alias("_mrev"))
    tic = ticket.groupBy("shipid").agg(F.count_distinct("ticketid").alias("_t"),
                                       rev("ticketcost").alias("_trev"))
    return (ship.select("shipid", "shipname", "shiptype", "status")
            .join(cruises, "shipid", "left").join(man, "shipid", "left").join(tic, "shipid", "left")
            .select("shipid", "shipname",
                    F.coalesce("cruises", F.lit(0)).cast("long").alias("cruises"),
                    "shiptype", "status",
                    F.when(F.coalesce("_m", F.lit(0)) > 0, F.col("_m"))
                    .otherwise(F.coalesce("_t", F.lit(0))).cast("long").alias("bookings"),
                    F.coalesce("_mrev", "_trev", F.lit(0)).cast("decimal(18,2)").alias("revenue")))


def _stops_per_cruise(cruise: DataFrame, portincruise: DataFrame, port: DataFrame) -> DataFrame:
    """Per existing cruise: stops whose port exists (``nstops``)."""
    stops = (portincruise.join(cruise.select("cruiseid"), "cruiseid", "left_semi")
             .join(port.select("portid"), "portid", "left_semi"))
    return stops.groupBy("cruiseid").agg(F.count(F.lit(1)).alias("nstops"))


def _cruise_countries(cruise: DataFrame, portincruise: DataFrame, port: DataFrame) -> DataFrame:
    """Distinct (cruiseid, countrycode) over stops of existing cruises at existing ports."""
    return (portincruise.join(cruise.select("cruiseid"), "cruiseid", "left_semi")
            .join(port.select("portid", "countrycode"), "portid", "inner")
            .select("cruiseid", "countrycode").distinct())


def _captain_countries(assignments: DataFrame, cruise: DataFrame, portincruise: DataFrame,
                       port: DataFrame) -> DataFrame:
    pairs = assignments.select("captainid", "cruiseid").distinct()
    return (pairs.join(_cruise_countries(cruise, portincruise, port), "cruiseid", "inner")
            .groupBy("captainid").agg(F.count_distinct("countrycode").alias("countries")))


def busiest_captains(captain: DataFrame, shipincruise: DataFrame, ship: DataFrame,
                     cruise: DataFrame, portincruise: DataFrame, port: DataFrame) -> DataFrame:
    """Captains tied for the most distinct cruises (cruises without stops count for the
    ranking), with their cargo and passenger ships, stop visits and countries measured over
    the cruises that have stops.  A winner with no such cruise drops out."""
    sic = shipincruise.join(captain.select("captainid"), "captainid", "left_semi")
    n = sic.groupBy("captainid").agg(F.count_distinct("cruiseid").alias("n"))
    top = n.agg(F.max("n")).scalar()
    winners = n.filter(F.col("n") == top).select("captainid")
    rows = sic.join(winners, "captainid", "left_semi")
    visited = rows.join(_stops_per_cruise(cruise, portincruise, port), "cruiseid", "inner")
    kinds = ship.select("shipid", enum_is("shiptype", "carg").alias("_carg"),
                        enum_is("shiptype", "pass").alias("_pass"))
    measures = (visited.join(kinds, "shipid", "left").groupBy("captainid").agg(
        F.count_distinct(F.when(F.col("_carg"), F.col("shipid"))).alias("carg"),
        F.count_distinct(F.when(F.col("_pass"), F.col("shipid"))).alias("pass"),
        F.sum("nstops").alias("ports")))
    countries = _captain_countries(visited, cruise, portincruise, port)
    return (captain.select("captainid", "lname", "fname", "patr")
            .join(measures, "captainid", "inner").join(countries, "captainid", "left")
            .select("captainid", "lname", "fname", "patr",
                    F.col("carg").cast("long").alias("carg"), F.col("pass").cast("long").alias("pass"),
                    F.col("ports").cast("long").alias("ports"),
                    F.coalesce("countries", F.lit(0)).cast("long").alias("countries")))


def busiest_captains_passenger(captain: DataFrame, shipincruise: DataFrame, ship: DataFrame,
                               cruise: DataFrame, portincruise: DataFrame,
                               port: DataFrame) -> DataFrame:
    """The second formulation of the busiest-captain report: ranked only over cruises with
    stops; ``pass`` is the distinct passenger ships over all the winner's assignments and
    ``carg`` is the cruise count minus ``pass`` (so it may be negative); winners without a
    passenger ship drop out."""
    sic = shipincruise.join(captain.select("captainid"), "captainid", "left_semi")
    visited = sic.join(_stops_per_cruise(cruise, portincruise, port), "cruiseid", "inner")
    per = visited.groupBy("captainid").agg(F.count_distinct("cruiseid").alias("n"),
                                            F.sum("nstops").alias("ports"))
    top = per.agg(F.max("n")).scalar()
    winners = per.filter(F.col("n") == top)
    passenger = ship.filter(enum_is("shiptype", "pass")).select("shipid")
    pass_ships = (sic.join(winners.select("captainid"), "captainid", "left_semi")
                  .join(passenger, "shipid", "left_semi")
                  .groupBy("captainid").agg(F.count_distinct("shipid").alias("pass")))
    countries = _captain_countries(visited.join(winners.select("captainid"), "captainid", "left_semi"),
                                   cruise, portincruise, port)
    return (captain.select("captainid", "lname", "fname", "patr")
            .join(winners, "captainid", "inner").join(pass_ships, "captainid", "inner")
            .join(countries, "captainid", "left")
            .select("captainid", "lname", "fname", "patr",
                    (F.col("n") - F.col("pass")).cast("long").alias("carg"),
                    F.col("pass").cast("long").alias("pass"),
                    F.col("ports").cast("long").alias("ports"),
                    F.coalesce("countries", F.lit(0)).cast("long").alias("countries")))


def cruise_revenue(cruise: DataFrame, portincruise: DataFrame, shipincruise: DataFrame,
                   ticket: DataFrame, shipmanifest: DataFrame, as_of: AsOf = None,
                   years: int = 1) -> DataFrame:
    """Stops, convoy size and paid revenue of every cruise departing after ``as_of`` minus
    ``years`` (later and future cruises included).  Revenue is credited to the cruise of a
    booking's first stop; no cost is subtracted."""
    recent = cruise.filter(F.col("depdate") > F.add_months(_as_of(as_of), -12 * years))
    keys = recent.select("cruiseid")
    stops = portincruise.join(keys, "cruiseid", "left_semi")
    ports = stops.groupBy("cruiseid").agg(F.count_distinct("numberincruise").alias("_ports"))
    ships = (shipincruise.join(keys, "cruiseid", "left_semi")
             .groupBy("cruiseid").agg(F.count_distinct("shipid").alias("_ships")))
    origin = stops.select(F.col("numberincruise").alias("fromport"), "cruiseid")

    def paid_revenue(bookings: DataFrame, amount: str, name: str) -> DataFrame:
        return (bookings.filter(F.col("paymentdate").isNotNull()).select("fromport", amount)
                .join(origin, "fromport", "inner").groupBy("cruiseid")
                .agg(F.sum(amount).alias(name)))

    zero = F.lit(0).cast("decimal(18,2)")
    return (recent.join(ports, "cruiseid", "left").join(ships, "cruiseid", "left")
            .join(paid_revenue(ticket, "ticketcost", "_pass"), "cruiseid", "left")
            .join(paid_revenue(shipmanifest, "totalcost", "_carg"), "cruiseid", "left")
            .select("cruiseid", "depdate", "ardate", "distance", "warships",
                    F.coalesce("_ports", F.lit(0)).cast("long").alias("number_of_ports"),
                    (F.coalesce("_ships", F.lit(0)) + F.col("warships")).cast("long")
                    .alias("number_of_ships"),
                    F.coalesce("_pass", zero).cast("decimal(18,2)").alias("profit_pass"),
                    F.coalesce("_carg", zero).cast("decimal(18,2)").alias("profit_carg"))
            .withColumn("total_profit",
                        (F.col("profit_pass") + F.col("profit_carg")).cast("decimal(19,2)")))


def client_activity(client: DataFrame, ticket: DataFrame, shipmanifest: DataFrame,
                    portincruise: DataFrame, distinct_sums: bool = True) -> DataFrame:
    """Paid manifests, tickets, span lengths and cruises per client, ordered by client.

    A paid booking counts when its own first stop exists, or when the client has a paid
    booking of the other kind whose first stop exists (the established report pairs every
    manifest with every ticket; this computes the same without forming the pairs).
    ``ports`` sums the distinct span lengths ``toport - fromport + 1`` of each kind; with
    ``distinct_sums=False`` each booking's length counts.  ``cruises`` counts the distinct
    cruises of the existing first stops.  Clients with nothing counted are absent.
    """
    stops = portincruise.select(F.col("numberincruise").alias("fromport"), "cruiseid")

    def paid(bookings: DataFrame, id_col: str, kind: str) -> DataFrame:
        return (bookings.filter(F.col("paymentdate").isNotNull())
                .select("clientid", F.col(id_col).alias("bid"), "fromport",
                        (F.col("toport") - F.col("fromport") + 1).alias("span"))
                .join(stops, "fromport", "left")
                .withColumn("kind", F.lit(kind)))

    both = paid(ticket, "ticketid", "t").unionByName(paid(shipmanifest, "manifestid", "m"))
    flags = both.groupBy("clientid").agg(
        F.max(F.when((F.col("kind") == "t") & F.col("cruiseid").isNotNull(), True)).alias("_ts"),
        F.max(F.when((F.col("kind") == "m") & F.col("cruiseid").isNotNull(), True)).alias("_ms"))
    counted = both.join(flags, "clientid", "inner").filter(
        F.col("cruiseid").isNotNull()
        | ((F.col("kind") == "m") & F.coalesce("_ts", F.lit(False)))
        | ((F.col("kind") == "t") & F.coalesce("_ms", F.lit(False))))
    if distinct_sums:
        span_t = F.sum_distinct(F.when(F.col("kind") == "t", F.col("span")))
        span_m = F.sum_distinct(F.when(F.col("kind") == "m", F.col("span")))
    else:
        span_t = F.sum(F.when(F.col("kind") == "t", F.col("span")))
        span_m = F.sum(F.when(F.col("kind") == "m", F.col("span")))
    per = counted.groupBy("clientid").agg(
        F.count_distinct(F.when(F.col("kind") == "m", F.col("bid"))).alias("manifests"),
        F.count_distinct(F.when(F.col("kind") == "t", F.col("bid"))).alias("tickets"),
        (F.coalesce(span_t, F.lit(0)) + F.coalesce(span_m, F.lit(0))).alias("ports"),
        F.count_distinct("cruiseid").alias("cruises"))
    return (client.select("clientid", "passeries", "pasnumber", "lname", "fname", "patr")
            .join(per, "clientid", "inner")
            .select("clientid", "passeries", "pasnumber", "lname", "fname", "patr",
                    F.col("manifests").cast("long").alias("manifests"),
                    F.col("tickets").cast("long").alias("tickets"),
                    F.col("ports").cast("long").alias("ports"),
                    F.col("cruises").cast("long").alias("cruises"))
            .orderBy("clientid"))


def decommission_reasons(actofdecommission: DataFrame, decommissionreason: DataFrame,
                         as_of: AsOf = None, years: int = 5) -> DataFrame:
    """Ships retired per year over the last ``years`` years (the first year is partial),
    with the commonest reason or reasons of each year joined by ``', '`` in ascending
    order.  Counts ships, not acts: one act may retire several ships."""
    acts = (actofdecommission
            .filter(F.col("decommissiondate") > F.add_months(_as_of(as_of), -12 * years))
            .join(decommissionreason, "reasonid", "inner"))
    per_reason = (acts.groupBy(F.year("decommissiondate").alias("year"), "reasonname")
                  .agg(F.count(F.lit(1)).alias("n")))
    by_year = Window.partitionBy("year")
    ranked = (per_reason.withColumn("_total", F.sum("n").over(by_year))
              .withColumn("_top", F.max("n").over(by_year)))
    return (ranked.groupBy("year").agg(
        F.first("_total").alias("decommissioned"),
        F.array_join(F.array_sort(F.collect_list(
            F.when(F.col("n") == F.col("_top"), F.col("reasonname")))), ", ").alias("reason"))
        .select(F.col("year").cast("int").alias("year"),
                F.col("decommissioned").cast("long").alias("decommissioned"), "reason"))


def captain_schedule_gaps(shipincruise: DataFrame, cruise: DataFrame) -> DataFrame:
    """For each captain's cruise, the days from its arrival to the departure of the same
    captain's next cruise (by departure, then cruise id); negative when they overlap, NULL
    for the last one.  Columns: captainid, cruiseid, depdate, ardate, next_cruiseid, gap_days."""
    trips = (shipincruise.select("captainid", "cruiseid").distinct()
             .join(cruise.select("cruiseid", "depdate", "ardate"), "cruiseid", "inner"))
    nxt = Window.partitionBy("captainid").orderBy("depdate", "cruiseid")
    return (trips.withColumn("next_cruiseid", F.lead("cruiseid").over(nxt))
            .withColumn("_next_dep", F.lead("depdate").over(nxt))
            .select("captainid", "cruiseid", "depdate", "ardate", "next_cruiseid",
                    F.datediff("_next_dep", "ardate").cast("int").alias("gap_days")))


def client_lifetime_value(client: DataFrame, ticket: DataFrame, shipmanifest: DataFrame, portincruise: DataFrame,
                          cruise: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Paid bookings and revenue per client and rolling year, with the total so far.

    Years end on ``as_of`` and on the same day of each earlier year; a payment on that day
    belongs to the year it ends.  Later payments, unpaid bookings and unknown clients do not
    count.  ``first_voyage`` and ``last_voyage`` are the earliest and latest known departures
    over all of a client's counted bookings."""
    end = _as_of(as_of)
    paid = (ticket.select("clientid", "fromport", "paymentdate", F.col("ticketcost").alias("cost"))
            .unionByName(shipmanifest.select("clientid", "fromport", "paymentdate", F.col("totalcost").alias("cost")))
            .filter(F.col("paymentdate") <= end)
            .join(client.select("clientid"), "clientid", "left_semi"))
    departures = (portincruise.join(cruise, "cruiseid")
                  .select(F.col("numberincruise").alias("fromport"), "depdate"))
    back = F.year(end) - F.year("paymentdate")
    same_year = F.add_months(end, back * -12)
    year_end = F.when(F.col("paymentdate") <= same_year, same_year).otherwise(F.add_months(end, (back - 1) * -12))
    years = (paid.join(departures, "fromport", "left").groupBy("clientid", year_end.alias("year_end"))
             .agg(F.count(F.lit(1)).alias("bookings"), F.sum("cost").cast("decimal(18,2)").alias("revenue"),
                  F.min("depdate").alias("first"), F.max("depdate").alias("last")))
    whole = Window.partitionBy("clientid")
    return years.select("clientid", "year_end", "bookings", "revenue",
                        F.sum("revenue").over(whole.orderBy("year_end")).cast("decimal(18,2)").alias("revenue_to_date"),
                        F.min("first").over(whole).alias("first_voyage"), F.max("last").over(whole).alias("last_voyage"))
