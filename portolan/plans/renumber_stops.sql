-- New ids follow cruise and old id; legs are counted over the stops before and after.
WITH ids AS (
    SELECT numberincruise AS old, row_number() OVER (ORDER BY cruiseid NULLS FIRST, numberincruise) AS new
    FROM (SELECT numberincruise, min(cruiseid) AS cruiseid FROM portincruise WHERE numberincruise IS NOT NULL GROUP BY ALL)
), bookings AS (
    SELECT 'ticket' AS "table", ticketid AS bookingid, fromport, toport FROM ticket
    UNION ALL SELECT 'shipmanifest', manifestid, fromport, toport FROM shipmanifest
)
SELECT b."table", b.bookingid,
       CASE WHEN t.new IS NOT NULL THEN f.new END AS fromport, CASE WHEN f.new IS NOT NULL THEN t.new END AS toport,
       (SELECT count(*) FROM portincruise s WHERE s.numberincruise >= b.fromport AND s.numberincruise < b.toport) AS legs_before,
       CASE WHEN f.new IS NOT NULL AND t.new IS NOT NULL THEN CASE WHEN t.new > f.new THEN t.new - f.new ELSE 0 END END AS legs_after
FROM bookings b LEFT JOIN ids f ON f.old = b.fromport LEFT JOIN ids t ON t.old = b.toport
