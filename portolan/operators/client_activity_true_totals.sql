-- As client_activity, but span lengths summed once per matched booking.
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
), mt AS (SELECT DISTINCT clientid, ticketid, tt - tf + 1 AS len FROM matched WHERE ticketid IS NOT NULL),
mm AS (SELECT DISTINCT clientid, manifestid, mt - mf + 1 AS len FROM matched WHERE manifestid IS NOT NULL),
agg AS (
    SELECT clientid, count(DISTINCT manifestid) AS manifests, count(DISTINCT ticketid) AS tickets,
           count(DISTINCT cruiseid) AS cruises
    FROM matched GROUP BY clientid
)
SELECT k.clientid, k.passeries, k.pasnumber, k.lname, k.fname, k.patr,
       a.manifests, a.tickets,
       coalesce((SELECT sum(len) FROM mt WHERE mt.clientid = a.clientid), 0)
       + coalesce((SELECT sum(len) FROM mm WHERE mm.clientid = a.clientid), 0) AS ports,
       a.cruises
FROM agg a JOIN client k ON k.clientid = a.clientid
ORDER BY k.clientid
