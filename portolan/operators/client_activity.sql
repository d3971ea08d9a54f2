-- Every paid manifest paired with every paid ticket of its client (a missing side is NULL),
-- each pair matched to the stops equal to either first stop.
WITH pm AS (SELECT * FROM shipmanifest WHERE paymentdate IS NOT NULL),
pt AS (SELECT * FROM ticket WHERE paymentdate IS NOT NULL),
pairs AS (
    SELECT k.clientid, m.manifestid, m.fromport AS mf, m.toport AS mt,
           t.ticketid, t.fromport AS tf, t.toport AS tt
    FROM client k
    LEFT JOIN pm m ON m.clientid = k.clientid
    LEFT JOIN pt t ON t.clientid = k.clientid
), matched AS (
    SELECT p.*, s.cruiseid FROM pairs p
    JOIN portincruise s ON s.numberincruise = p.tf
    UNION ALL
    SELECT p.*, s.cruiseid FROM pairs p
    JOIN portincruise s ON s.numberincruise = p.mf
    WHERE p.tf IS NULL OR p.tf <> p.mf
)
SELECT k.clientid, k.passeries, k.pasnumber, k.lname, k.fname, k.patr,
       count(DISTINCT x.manifestid) AS manifests, count(DISTINCT x.ticketid) AS tickets,
       coalesce(sum(DISTINCT x.tt - x.tf + 1), 0) + coalesce(sum(DISTINCT x.mt - x.mf + 1), 0) AS ports,
       count(DISTINCT x.cruiseid) AS cruises
FROM matched x JOIN client k ON k.clientid = x.clientid
GROUP BY k.clientid, k.passeries, k.pasnumber, k.lname, k.fname, k.patr
ORDER BY k.clientid
