-- Manifest quote: rate x legs x accepted weight + both unloading fees x (1 + surcharge).
WITH RECURSIVE r AS (SELECT DISTINCT request_seq, shipid, clientid, fromport, toport, paymentdate, cargo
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
), it AS (
    SELECT x.request_seq, x.e.pos AS pos, x.e.item.i AS cargoid, x.e.item.w AS weight,
           coalesce(c.typeid = sh.typeid, FALSE) AS ok, sl.peak, sl.tonnage
    FROM (SELECT request_seq, shipid,
                 unnest(list_transform(cargo, lambda v, k: {'item': v, 'pos': k})) AS e
          FROM r WHERE cargo IS NOT NULL) x
    LEFT JOIN cargo c ON c.cargoid = x.e.item.i
    LEFT JOIN ship sh ON sh.shipid = x.shipid
    JOIN sl ON sl.request_seq = x.request_seq
), walk(request_seq, pos, a, accepted) AS (
    SELECT request_seq, 0, CAST(0 AS DECIMAL(18,3)), CAST(NULL AS BOOLEAN) FROM r WHERE cargo IS NOT NULL
    UNION ALL
    SELECT it.request_seq, it.pos,
           CAST(CASE WHEN it.weight IS NULL THEN NULL
                     WHEN coalesce(it.ok AND w.a + it.weight + it.peak <= it.tonnage, FALSE)
                     THEN w.a + it.weight ELSE w.a END AS DECIMAL(18,3)),
           coalesce(it.ok AND w.a IS NOT NULL AND it.weight IS NOT NULL
                    AND w.a + it.weight + it.peak <= it.tonnage, FALSE)
    FROM walk w JOIN it ON it.request_seq = w.request_seq AND it.pos = w.pos + 1
), fin AS (
    SELECT request_seq, a, count(*) FILTER (WHERE NOT accepted) OVER (PARTITION BY request_seq) AS skipped
    FROM walk QUALIFY pos = max(pos) OVER (PARTITION BY request_seq)
),
q AS (SELECT r.request_seq, r.shipid, r.fromport, r.toport, r.paymentdate, sl.legs, fin.a
      FROM r JOIN sl USING (request_seq) JOIN fin USING (request_seq) WHERE r.cargo IS NOT NULL)
SELECT q.request_seq, q.legs, q.a AS accepted_weight, CAST(round(
    CAST(CASE WHEN q.paymentdate IS NULL THEN 0.01 ELSE sh.transpcost END AS DECIMAL(9,3))
      * CAST(q.legs AS DECIMAL(10,0)) * CAST(q.a AS DECIMAL(18,3))
    + (CAST(CASE WHEN q.paymentdate IS NULL THEN 0.01 ELSE pf.unloadcost END AS DECIMAL(9,2))
       + CAST(CASE WHEN q.paymentdate IS NULL THEN 0.01 ELSE pt.unloadcost END AS DECIMAL(9,2)))
      * (1 + CAST(ct.costcoef AS DECIMAL(5,2)) * 0.01), 2) AS DECIMAL(38,2)) AS price
FROM q
LEFT JOIN ship sh ON sh.shipid = q.shipid
LEFT JOIN refcode ct ON ct.codeset = 'cargotype' AND ct.code = sh.typeid
LEFT JOIN (SELECT s.numberincruise, p.unloadcost FROM portincruise s JOIN port p ON p.portid = s.portid) pf
  ON pf.numberincruise = q.fromport
LEFT JOIN (SELECT s.numberincruise, p.unloadcost FROM portincruise s JOIN port p ON p.portid = s.portid) pt
  ON pt.numberincruise = q.toport
