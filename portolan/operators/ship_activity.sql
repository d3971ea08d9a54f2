-- Per ship: distinct cruises; manifests (else tickets); sum of distinct prices of those.
WITH c AS (SELECT shipid, count(DISTINCT cruiseid) AS n FROM shipincruise GROUP BY shipid),
m AS (SELECT shipid, count(DISTINCT manifestid) AS n, sum(DISTINCT totalcost) AS rev
      FROM shipmanifest GROUP BY shipid),
t AS (SELECT shipid, count(DISTINCT ticketid) AS n, sum(DISTINCT ticketcost) AS rev
      FROM ticket GROUP BY shipid)
SELECT s.shipid, s.shipname, coalesce(c.n, 0) AS cruises, s.shiptype, s.status,
       CASE WHEN coalesce(m.n, 0) > 0 THEN m.n ELSE coalesce(t.n, 0) END AS bookings,
       CAST(coalesce(m.rev, t.rev, 0) AS DECIMAL(18,2)) AS revenue
FROM ship s LEFT JOIN c USING (shipid) LEFT JOIN m USING (shipid) LEFT JOIN t USING (shipid)
