-- Legs where stored paid tickets exceed the cabin's seats.
WITH cab AS (SELECT shipid, c.cabinid AS cabinid, c.typeid AS typeid FROM (SELECT shipid, unnest(cabins) AS c FROM ship)),
cr AS (
    SELECT k.shipid, k.cabinid, r.seats, r.transpcost AS rate
    FROM (SELECT shipid, cabinid, min(typeid) AS typeid FROM cab GROUP BY shipid, cabinid HAVING count(*) = 1) k
    JOIN refcode r ON r.codeset = 'cabintype' AND r.code = k.typeid
),
snap AS (
    SELECT t.shipid, t.cabinid, s.numberincruise AS leg, count(t.paymentdate) AS paid
    FROM ticket t JOIN portincruise s ON s.numberincruise >= t.fromport AND s.numberincruise < t.toport
    GROUP BY 1, 2, 3
)
SELECT snap.shipid, snap.cabinid, snap.leg, snap.paid, cr.seats
FROM snap JOIN cr ON cr.shipid = snap.shipid AND cr.cabinid = snap.cabinid
WHERE snap.paid > cr.seats
