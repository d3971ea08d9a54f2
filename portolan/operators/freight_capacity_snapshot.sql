-- Paid and held stored freight weight on every (ship, leg) covered.
WITH m AS (
    SELECT shipid, fromport, toport, paymentdate,
           coalesce(list_sum(list_transform(items, lambda x: coalesce(x.weight, 0))), 0) AS w
    FROM shipmanifest
)
SELECT m.shipid, s.numberincruise AS leg,
       coalesce(sum(w) FILTER (WHERE paymentdate IS NOT NULL), 0) AS paid_weight,
       coalesce(sum(w) FILTER (WHERE paymentdate IS NULL), 0) AS held_weight
FROM m JOIN portincruise s ON s.numberincruise >= m.fromport AND s.numberincruise < m.toport
GROUP BY m.shipid, s.numberincruise
