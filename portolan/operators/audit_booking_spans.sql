-- Stored bookings with an empty, unknown, cross-cruise or foreign-stop span (first problem).
WITH b AS (
    SELECT 'ticket' AS "table", ticketid AS bookingid, fromport, toport FROM ticket
    UNION ALL
    SELECT 'shipmanifest', manifestid, fromport, toport FROM shipmanifest
), j AS (
    SELECT b.*, f.cruiseid AS fc, t.cruiseid AS tc,
           (SELECT count(*) FROM portincruise s
             WHERE s.numberincruise >= b.fromport AND s.numberincruise < b.toport
               AND s.cruiseid IS DISTINCT FROM f.cruiseid) AS foreign_stops
    FROM b
    LEFT JOIN portincruise f ON f.numberincruise = b.fromport
    LEFT JOIN portincruise t ON t.numberincruise = b.toport
)
SELECT "table", bookingid,
       CASE WHEN fromport >= toport THEN 'empty_span'
            WHEN fc IS NULL OR tc IS NULL THEN 'unknown_stop'
            WHEN fc <> tc THEN 'cross_cruise'
            WHEN foreign_stops > 0 THEN 'foreign_legs' END AS problem
FROM j
WHERE fromport >= toport OR fc IS NULL OR tc IS NULL OR fc <> tc OR foreign_stops > 0
