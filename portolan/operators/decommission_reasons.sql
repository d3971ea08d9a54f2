-- Ships retired per year since 2021-06-30 and the year's commonest reason(s).
WITH acts AS (
    SELECT s.shipid, s.decommission.decommissiondate AS d, r.name AS reason
    FROM ship s JOIN refcode r
      ON r.codeset = 'decommissionreason' AND r.code = s.decommission.reasonid
    WHERE s.decommission IS NOT NULL
      AND s.decommission.decommissiondate > DATE '2026-06-30' - INTERVAL 5 YEAR
), per AS (
    SELECT CAST(year(d) AS INTEGER) AS year, reason, count(*) AS n FROM acts GROUP BY 1, 2
)
SELECT year, sum(n) AS decommissioned,
       string_agg(CASE WHEN n = top THEN reason END, ', ' ORDER BY reason) AS reason
FROM (SELECT *, max(n) OVER (PARTITION BY year) AS top FROM per)
GROUP BY year
