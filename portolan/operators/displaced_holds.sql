-- Late-paying ticket requests and the stored holds on their cabin and legs they ignore.
WITH r AS (SELECT DISTINCT request_seq, ticketid, clientid, fromport, toport, shipid, cabinid, paymentdate
           FROM booking_request WHERE kind = 'ticket'), d AS (SELECT r.request_seq, c.depdate FROM r JOIN portincruise p ON p.numberincruise = r.fromport
           JOIN cruise c ON c.cruiseid = p.cruiseid),
late AS (SELECT r.*, d.depdate AS departure FROM r JOIN d USING (request_seq)
         WHERE r.paymentdate IS NOT NULL AND r.paymentdate + 7 > d.depdate),
rl AS (SELECT late.*, s.numberincruise AS leg FROM late
       JOIN portincruise s ON s.numberincruise >= late.fromport AND s.numberincruise < late.toport),
h AS (SELECT rl.request_seq, count(DISTINCT t.ticketid) AS held
      FROM rl JOIN ticket t ON t.shipid = rl.shipid AND t.cabinid = rl.cabinid
       AND t.fromport <= rl.leg AND t.toport > rl.leg AND t.paymentdate IS NULL
      GROUP BY rl.request_seq)
SELECT late.request_seq, late.departure, late.paymentdate, coalesce(h.held, 0) AS held
FROM late LEFT JOIN h USING (request_seq)
