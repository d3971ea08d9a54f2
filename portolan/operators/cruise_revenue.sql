-- Cruises departing after 2025-06-30: stops, convoy size and paid revenue by first stop.
WITH rc AS (SELECT * FROM cruise WHERE depdate > DATE '2026-06-30' - INTERVAL 1 YEAR),
np AS (SELECT cruiseid, count(DISTINCT numberincruise) AS n FROM portincruise GROUP BY cruiseid),
ns AS (SELECT cruiseid, count(DISTINCT shipid) AS n FROM shipincruise GROUP BY cruiseid),
pp AS (SELECT s.cruiseid, sum(t.ticketcost) AS v FROM ticket t
       JOIN portincruise s ON s.numberincruise = t.fromport
       WHERE t.paymentdate IS NOT NULL GROUP BY s.cruiseid),
pc AS (SELECT s.cruiseid, sum(m.totalcost) AS v FROM shipmanifest m
       JOIN portincruise s ON s.numberincruise = m.fromport
       WHERE m.paymentdate IS NOT NULL GROUP BY s.cruiseid)
SELECT rc.cruiseid, rc.depdate, rc.ardate, rc.distance, rc.warships,
       coalesce(np.n, 0) AS number_of_ports,
       coalesce(ns.n, 0) + rc.warships AS number_of_ships,
       CAST(coalesce(pp.v, 0) AS DECIMAL(18,2)) AS profit_pass,
       CAST(coalesce(pc.v, 0) AS DECIMAL(18,2)) AS profit_carg,
       CAST(coalesce(pp.v, 0) + coalesce(pc.v, 0) AS DECIMAL(19,2)) AS total_profit
FROM rc LEFT JOIN np USING (cruiseid) LEFT JOIN ns USING (cruiseid)
LEFT JOIN pp USING (cruiseid) LEFT JOIN pc USING (cruiseid)
