-- Unpaid bookings that depart less than a week after 2026-06-30, or have departed.
WITH h AS (
    SELECT 'ticket' AS "table", ticketid AS bookingid, shipid, fromport FROM ticket WHERE paymentdate IS NULL
    UNION ALL
    SELECT 'shipmanifest', manifestid, shipid, fromport FROM shipmanifest WHERE paymentdate IS NULL
)
SELECT h."table", h.bookingid, h.shipid, c.depdate AS departure
FROM h JOIN portincruise s ON s.numberincruise = h.fromport JOIN cruise c ON c.cruiseid = s.cruiseid
WHERE c.depdate < DATE '2026-07-07'
