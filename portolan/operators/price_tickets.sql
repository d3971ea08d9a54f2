-- Ticket quote: cabin rate (0.01 when unpaid) times legs.
WITH r AS (SELECT DISTINCT request_seq, ticketid, clientid, fromport, toport, shipid, cabinid, paymentdate
           FROM booking_request WHERE kind = 'ticket'), cab AS (SELECT shipid, c.cabinid AS cabinid, c.typeid AS typeid FROM (SELECT shipid, unnest(cabins) AS c FROM ship)),
cr AS (
    SELECT k.shipid, k.cabinid, r.seats, r.transpcost AS rate
    FROM (SELECT shipid, cabinid, min(typeid) AS typeid FROM cab GROUP BY shipid, cabinid HAVING count(*) = 1) k
    JOIN refcode r ON r.codeset = 'cabintype' AND r.code = k.typeid
),
l AS (SELECT r.request_seq, count(s.numberincruise) AS legs FROM r
      LEFT JOIN portincruise s ON s.numberincruise >= r.fromport AND s.numberincruise < r.toport
      GROUP BY r.request_seq),
q AS (SELECT r.request_seq, l.legs,
             CAST(CASE WHEN r.paymentdate IS NULL THEN 0.01 ELSE cr.rate END AS DECIMAL(8,2)) AS rate
      FROM r JOIN l USING (request_seq)
      LEFT JOIN cr ON cr.shipid = r.shipid AND cr.cabinid = r.cabinid)
SELECT request_seq, legs, rate, CAST(rate * legs AS DECIMAL(18,2)) AS price FROM q
