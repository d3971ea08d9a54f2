-- Stored manifests whose cost differs from the freight formula over their stored items.
WITH q AS (
    SELECT m.manifestid, m.shipid, m.fromport, m.toport, m.paymentdate, m.totalcost,
           coalesce(list_sum(list_transform(m.items, lambda x: coalesce(x.weight, 0))), 0) AS a,
           (SELECT count(*) FROM portincruise s
             WHERE s.numberincruise >= m.fromport AND s.numberincruise < m.toport) AS legs
    FROM shipmanifest m
), e AS (
    SELECT q.manifestid, q.totalcost, CAST(round(
    CAST(CASE WHEN q.paymentdate IS NULL THEN 0.01 ELSE sh.transpcost END AS DECIMAL(9,3))
      * CAST(q.legs AS DECIMAL(10,0)) * CAST(q.a AS DECIMAL(18,3))
    + (CAST(CASE WHEN q.paymentdate IS NULL THEN 0.01 ELSE pf.unloadcost END AS DECIMAL(9,2))
       + CAST(CASE WHEN q.paymentdate IS NULL THEN 0.01 ELSE pt.unloadcost END AS DECIMAL(9,2)))
      * (1 + CAST(ct.costcoef AS DECIMAL(5,2)) * 0.01), 2) AS DECIMAL(38,2)) AS expected
    FROM q
    LEFT JOIN ship sh ON sh.shipid = q.shipid
LEFT JOIN refcode ct ON ct.codeset = 'cargotype' AND ct.code = sh.typeid
LEFT JOIN (SELECT s.numberincruise, p.unloadcost FROM portincruise s JOIN port p ON p.portid = s.portid) pf
  ON pf.numberincruise = q.fromport
LEFT JOIN (SELECT s.numberincruise, p.unloadcost FROM portincruise s JOIN port p ON p.portid = s.portid) pt
  ON pt.numberincruise = q.toport
)
SELECT manifestid, totalcost, expected FROM e WHERE expected IS NULL OR totalcost <> expected
