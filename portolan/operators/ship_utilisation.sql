-- Seats and freight sold on each leg a ship sails, against what it can carry.
WITH cab AS (SELECT shipid, c.cabinid AS cabinid, c.typeid AS typeid FROM (SELECT shipid, unnest(cabins) AS c FROM ship)),
cap AS (
    SELECT k.shipid, sum(r.seats) AS seats
    FROM (SELECT shipid, cabinid, min(typeid) AS typeid FROM cab GROUP BY shipid, cabinid HAVING count(*) = 1) k
    JOIN refcode r ON r.codeset = 'cabintype' AND r.code = k.typeid GROUP BY k.shipid
),
legs AS (
    SELECT DISTINCT a.cruiseid, a.shipid, s.numberincruise AS leg
    FROM shipincruise a JOIN portincruise s ON s.cruiseid = a.cruiseid
    WHERE s.numberincruise < (SELECT max(x.numberincruise) FROM portincruise x WHERE x.cruiseid = s.cruiseid)
),
seat AS (
    SELECT l.cruiseid, l.shipid, l.leg, count(t.paymentdate) AS paid, count(*) - count(t.paymentdate) AS held
    FROM legs l JOIN ticket t ON t.shipid = l.shipid AND t.fromport <= l.leg AND t.toport > l.leg GROUP BY 1, 2, 3
),
m AS (
    SELECT shipid, fromport, toport, paymentdate,
           coalesce(list_sum(list_transform(items, lambda x: coalesce(CAST(x.weight AS DECIMAL(19,3)), 0))), 0) AS w
    FROM shipmanifest
),
load AS (
    SELECT l.cruiseid, l.shipid, l.leg, sum(CASE WHEN m.paymentdate IS NOT NULL THEN w ELSE 0 END) AS paid,
           sum(CASE WHEN m.paymentdate IS NULL THEN w ELSE 0 END) AS held
    FROM legs l JOIN m ON m.shipid = l.shipid AND m.fromport <= l.leg AND m.toport > l.leg GROUP BY 1, 2, 3
),
n AS (
    SELECT l.cruiseid, l.shipid, l.leg, CAST(coalesce(cap.seats, 0) AS BIGINT) AS seats,
           coalesce(seat.paid, 0) AS seats_paid, coalesce(seat.held, 0) AS seats_held, ship.tonnage,
           CAST(coalesce(load.paid, 0) AS DECIMAL(19,3)) AS weight_paid,
           CAST(coalesce(load.held, 0) AS DECIMAL(19,3)) AS weight_held
    FROM legs l JOIN ship USING (shipid) LEFT JOIN cap USING (shipid)
    LEFT JOIN seat USING (cruiseid, shipid, leg) LEFT JOIN load USING (cruiseid, shipid, leg)
)
SELECT *, CAST(seats_paid AS DOUBLE) / nullif(seats, 0) AS seats_paid_share,
       CAST(seats_held AS DOUBLE) / nullif(seats, 0) AS seats_held_share,
       CAST(weight_paid AS DOUBLE) / nullif(CAST(tonnage AS DOUBLE), 0) AS tonnage_paid_share,
       CAST(weight_held AS DOUBLE) / nullif(CAST(tonnage AS DOUBLE), 0) AS tonnage_held_share
FROM n
