-- Every ticket request judged alone against the stored tickets.
WITH r AS (SELECT DISTINCT request_seq, ticketid, clientid, fromport, toport, shipid, cabinid, paymentdate
           FROM booking_request WHERE kind = 'ticket'), d AS (SELECT r.request_seq, c.depdate FROM r JOIN portincruise p ON p.numberincruise = r.fromport
           JOIN cruise c ON c.cruiseid = p.cruiseid), cab AS (SELECT shipid, c.cabinid AS cabinid, c.typeid AS typeid FROM (SELECT shipid, unnest(cabins) AS c FROM ship)),
cr AS (
    SELECT k.shipid, k.cabinid, r.seats, r.transpcost AS rate
    FROM (SELECT shipid, cabinid, min(typeid) AS typeid FROM cab GROUP BY shipid, cabinid HAVING count(*) = 1) k
    JOIN refcode r ON r.codeset = 'cabintype' AND r.code = k.typeid
),
l AS (SELECT r.request_seq, count(s.numberincruise) AS legs FROM r
      LEFT JOIN portincruise s ON s.numberincruise >= r.fromport AND s.numberincruise < r.toport
      GROUP BY r.request_seq),
rl AS (SELECT r.*, s.numberincruise AS leg FROM r
       JOIN portincruise s ON s.numberincruise >= r.fromport AND s.numberincruise < r.toport),
occ AS (SELECT rl.request_seq, rl.leg,
               (SELECT count(*) FROM ticket t
                 WHERE t.shipid = rl.shipid AND t.cabinid = rl.cabinid
                   AND t.fromport <= rl.leg AND t.toport > rl.leg
                   AND (t.paymentdate IS NOT NULL
                        OR (rl.paymentdate IS NOT NULL AND d.depdate IS NOT NULL
                            AND rl.paymentdate + 7 <= d.depdate))) AS visible,
               cr.seats
        FROM rl LEFT JOIN d USING (request_seq)
        LEFT JOIN cr ON cr.shipid = rl.shipid AND cr.cabinid = rl.cabinid),
ff AS (SELECT request_seq, min(leg) AS first_full_leg FROM occ WHERE visible >= seats GROUP BY 1),
q AS (SELECT r.*, l.legs, ff.first_full_leg, cr.seats,
             CAST(CAST(CASE WHEN r.paymentdate IS NULL THEN 0.01 ELSE cr.rate END AS DECIMAL(8,2)) * l.legs
                  AS DECIMAL(18,2)) AS price
      FROM r JOIN l USING (request_seq) LEFT JOIN ff USING (request_seq)
      LEFT JOIN cr ON cr.shipid = r.shipid AND cr.cabinid = r.cabinid)
SELECT request_seq, legs, first_full_leg, price,
       coalesce(first_full_leg IS NULL AND seats IS NOT NULL
                AND clientid IN (SELECT clientid FROM client)
                AND fromport IN (SELECT numberincruise FROM portincruise)
                AND toport IN (SELECT numberincruise FROM portincruise)
                AND coalesce(ticketid NOT IN (SELECT ticketid FROM ticket), TRUE)
                AND price >= 0.01 AND price <= 999999.99, FALSE) AS would_accept
FROM q
