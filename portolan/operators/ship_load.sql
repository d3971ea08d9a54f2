-- Per manifest request: legs, peak visible stored load under the hold rule, tonnage, fullness.
WITH r AS (SELECT DISTINCT request_seq, shipid, clientid, fromport, toport, paymentdate, cargo
           FROM booking_request WHERE kind = 'manifest'), d AS (SELECT r.request_seq, c.depdate FROM r JOIN portincruise p ON p.numberincruise = r.fromport
           JOIN cruise c ON c.cruiseid = p.cruiseid), m AS (
    SELECT shipid, fromport, toport, paymentdate,
           coalesce(list_sum(list_transform(items, lambda x: coalesce(x.weight, 0))), 0) AS w
    FROM shipmanifest
), rl AS (
    SELECT r.request_seq, r.shipid, r.paymentdate, s.numberincruise AS leg FROM r
    JOIN portincruise s ON s.numberincruise >= r.fromport AND s.numberincruise < r.toport
), ll AS (
    SELECT rl.request_seq, rl.leg,
           (SELECT coalesce(sum(m.w), 0) FROM m
             WHERE m.shipid = rl.shipid AND m.fromport <= rl.leg AND m.toport > rl.leg
               AND (m.paymentdate IS NOT NULL
                    OR (rl.paymentdate IS NOT NULL AND d.depdate IS NOT NULL
                        AND rl.paymentdate + 7 <= d.depdate))) AS load
    FROM rl LEFT JOIN d USING (request_seq)
), sl AS (
    SELECT r.request_seq, count(ll.leg) AS legs, coalesce(max(ll.load), 0) AS peak, sh.tonnage,
           coalesce(bool_or(ll.load >= sh.tonnage), FALSE) AS "full"
    FROM r LEFT JOIN ll USING (request_seq) LEFT JOIN ship sh ON sh.shipid = r.shipid
    GROUP BY r.request_seq, sh.tonnage
)
SELECT request_seq, legs, peak, tonnage, "full" FROM sl
