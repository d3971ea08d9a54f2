-- Stored tickets whose cost differs from rate times the legs their span covers now.
WITH cab AS (SELECT shipid, c.cabinid AS cabinid, c.typeid AS typeid FROM (SELECT shipid, unnest(cabins) AS c FROM ship)),
cr AS (
    SELECT k.shipid, k.cabinid, r.seats, r.transpcost AS rate
    FROM (SELECT shipid, cabinid, min(typeid) AS typeid FROM cab GROUP BY shipid, cabinid HAVING count(*) = 1) k
    JOIN refcode r ON r.codeset = 'cabintype' AND r.code = k.typeid
),
l AS (SELECT t.ticketid, count(s.numberincruise) AS legs FROM ticket t
      LEFT JOIN portincruise s ON s.numberincruise >= t.fromport AND s.numberincruise < t.toport
      GROUP BY t.ticketid),
e AS (SELECT t.ticketid, t.ticketcost,
             CAST(CAST(CASE WHEN t.paymentdate IS NULL THEN 0.01 ELSE cr.rate END AS DECIMAL(8,2)) * l.legs
                  AS DECIMAL(18,2)) AS expected
      FROM ticket t JOIN l USING (ticketid)
      LEFT JOIN cr ON cr.shipid = t.shipid AND cr.cabinid = t.cabinid)
SELECT ticketid, ticketcost, expected FROM e WHERE expected IS NULL OR ticketcost <> expected
