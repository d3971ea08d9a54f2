-- Captains tied for most distinct cruises; measures over the cruises that have stops.
WITH n AS (
    SELECT a.captainid, count(DISTINCT a.cruiseid) AS n
    FROM shipincruise a WHERE a.captainid IN (SELECT captainid FROM captain)
    GROUP BY a.captainid
), w AS (SELECT captainid FROM n WHERE n = (SELECT max(n) FROM n)),
j AS (
    SELECT a.captainid, a.shipid, p.countrycode
    FROM shipincruise a
    JOIN w ON w.captainid = a.captainid
    JOIN cruise c ON c.cruiseid = a.cruiseid
    JOIN portincruise s ON s.cruiseid = c.cruiseid
    JOIN port p ON p.portid = s.portid
)
SELECT k.captainid, k.lname, k.fname, k.patr,
       count(DISTINCT CASE WHEN rtrim(sh.shiptype) = 'carg' THEN j.shipid END) AS carg,
       count(DISTINCT CASE WHEN rtrim(sh.shiptype) = 'pass' THEN j.shipid END) AS pass,
       count(*) AS ports,
       count(DISTINCT j.countrycode) AS countries
FROM j JOIN captain k ON k.captainid = j.captainid
LEFT JOIN ship sh ON sh.shipid = j.shipid
GROUP BY k.captainid, k.lname, k.fname, k.patr
