-- Unordered pairs of one captain's assignments whose cruises' closed date ranges meet.
WITH a AS (
    SELECT DISTINCT s.cruiseid, s.shipid, s.captainid, c.depdate, c.ardate
    FROM shipincruise s JOIN cruise c ON c.cruiseid = s.cruiseid
)
SELECT x.captainid, x.cruiseid AS cruiseid_a, x.shipid AS shipid_a,
       y.cruiseid AS cruiseid_b, y.shipid AS shipid_b
FROM a x JOIN a y
  ON x.captainid = y.captainid
 AND (x.cruiseid < y.cruiseid OR (x.cruiseid = y.cruiseid AND x.shipid < y.shipid))
WHERE y.depdate <= x.ardate AND y.ardate >= x.depdate
