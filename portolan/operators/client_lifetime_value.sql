-- Paid revenue per client and rolling year up to 2026-06-30.
WITH years AS (
    SELECT CAST(DATE '2026-06-30' - to_years(CAST(k AS INTEGER)) AS DATE) AS year_end,
           CAST(DATE '2026-06-30' - to_years(CAST(k + 1 AS INTEGER)) AS DATE) AS before
    FROM range(200) r(k)
),
b AS (
    SELECT clientid, fromport, paymentdate, ticketcost AS cost FROM ticket
    UNION ALL SELECT clientid, fromport, paymentdate, totalcost FROM shipmanifest
),
d AS (
    SELECT b.clientid, y.year_end, b.cost, c.depdate
    FROM b JOIN years y ON b.paymentdate > y.before AND b.paymentdate <= y.year_end
    LEFT JOIN portincruise s ON s.numberincruise = b.fromport LEFT JOIN cruise c ON c.cruiseid = s.cruiseid
    WHERE b.clientid IN (SELECT clientid FROM client)
),
v AS (SELECT clientid, min(depdate) AS first_voyage, max(depdate) AS last_voyage FROM d GROUP BY clientid),
g AS (SELECT clientid, year_end, count(*) AS bookings, CAST(sum(cost) AS DECIMAL(18,2)) AS revenue FROM d GROUP BY 1, 2)
SELECT g.clientid, g.year_end, g.bookings, g.revenue,
       CAST((SELECT sum(o.revenue) FROM g o WHERE o.clientid = g.clientid AND o.year_end <= g.year_end) AS DECIMAL(18,2)) AS revenue_to_date,
       v.first_voyage, v.last_voyage
FROM g JOIN v USING (clientid)
