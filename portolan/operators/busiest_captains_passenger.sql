-- Ranked over cruises with stops only; pass = passenger ships, carg = cruises - pass.
WITH j AS (
    SELECT a.captainid, a.cruiseid, p.countrycode
    FROM shipincruise a
    JOIN captain k ON k.captainid = a.captainid
    JOIN cruise c ON c.cruiseid = a.cruiseid
    JOIN portincruise s ON s.cruiseid = c.cruiseid
    JOIN port p ON p.portid = s.portid
), per AS (
    SELECT captainid, count(DISTINCT cruiseid) AS n, count(*) AS ports,
           count(DISTINCT countrycode) AS countries
    FROM j GROUP BY captainid
), w AS (SELECT * FROM per WHERE n = (SELECT max(n) FROM per)),
ps AS (
    SELECT a.captainid, count(DISTINCT a.shipid) AS pass
    FROM shipincruise a JOIN ship sh ON sh.shipid = a.shipid
    WHERE rtrim(sh.shiptype) = 'pass' AND a.captainid IN (SELECT captainid FROM w)
    GROUP BY a.captainid
)
SELECT k.captainid, k.lname, k.fname, k.patr, w.n - ps.pass AS carg, ps.pass,
       w.ports, w.countries
FROM w JOIN ps USING (captainid) JOIN captain k ON k.captainid = w.captainid
WHERE ps.pass > 0
