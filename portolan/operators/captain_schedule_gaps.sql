-- Days between a captain's arrival and the same captain's next departure.
WITH t AS (
    SELECT DISTINCT s.captainid, s.cruiseid, c.depdate, c.ardate
    FROM shipincruise s JOIN cruise c ON c.cruiseid = s.cruiseid
)
SELECT captainid, cruiseid, depdate, ardate,
       lead(cruiseid) OVER w AS next_cruiseid,
       CAST(date_diff('day', ardate, lead(depdate) OVER w) AS INTEGER) AS gap_days
FROM t
WINDOW w AS (PARTITION BY captainid ORDER BY depdate, cruiseid)
