-- Legs of each distinct booking call: the existing stop ids inside [fromport, toport).
WITH r AS (
    SELECT DISTINCT request_seq, fromport, toport FROM booking_request
), l AS (
    SELECT r.request_seq,
           count(DISTINCT p.numberincruise) AS legs,
           min(p.numberincruise) AS first_leg,
           max(p.numberincruise) AS last_leg
    FROM r LEFT JOIN portincruise p
      ON p.numberincruise >= r.fromport AND p.numberincruise < r.toport
    GROUP BY r.request_seq
)
SELECT r.request_seq, l.legs, l.first_leg, l.last_leg,
       c.cruiseid AS origin_cruise, c.depdate AS departure
FROM r
JOIN l USING (request_seq)
LEFT JOIN portincruise s ON s.numberincruise = r.fromport
LEFT JOIN cruise c ON c.cruiseid = s.cruiseid
