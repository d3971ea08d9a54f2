-- Legs where stored paid freight exceeds the ship's tonnage.
WITH m AS (
    SELECT shipid, fromport, toport, paymentdate,
           coalesce(list_sum(list_transform(items, lambda x: coalesce(x.weight, 0))), 0) AS w
    FROM shipmanifest
), snap AS (
    SELECT m.shipid, s.numberincruise AS leg, sum(w) AS paid_weight
    FROM m JOIN portincruise s ON s.numberincruise >= m.fromport AND s.numberincruise < m.toport
    WHERE m.paymentdate IS NOT NULL
    GROUP BY 1, 2
)
SELECT snap.shipid, snap.leg, snap.paid_weight, sh.tonnage
FROM snap JOIN ship sh ON sh.shipid = snap.shipid
WHERE sh.tonnage IS NOT NULL AND snap.paid_weight > sh.tonnage
