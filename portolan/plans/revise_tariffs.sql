-- All tariffs raised by 7.5 percent, with the first rule that the changed row would break.
WITH port_rows AS (
    SELECT *, round(staycost * 1.075, 2) AS a, round(unloadcost * 1.075, 2) AS b FROM port
), port_judged AS (
    SELECT *, CASE WHEN abs(a) >= 10000000 OR abs(b) >= 10000000 THEN 'overflow'
                   WHEN portid IS NULL OR latitude IS NULL OR longitude IS NULL OR portname IS NULL OR a IS NULL OR b IS NULL OR countrycode IS NULL THEN 'not_null'
                   WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 OR a <= 0 OR b <= 0 THEN 'check' END AS reason
    FROM port_rows
), ship_rows AS (
    SELECT *, round(servcost * 1.075, 2) AS a, round(transpcost * 1.075, 3) AS b, rtrim(shiptype, ' ') AS kind FROM ship
), ship_judged AS (
    SELECT *, CASE WHEN abs(a) >= 10000000 OR abs(b) >= 1000000 THEN 'overflow'
                   WHEN shipid IS NULL OR shipname IS NULL OR shiptype IS NULL OR status IS NULL OR made IS NULL OR a IS NULL OR shiprank IS NULL THEN 'not_null'
                   WHEN a <= 0 OR b <= 0 OR tonnage <= 0 OR rtrim(shiprank, ' ') NOT IN ('A', 'B', 'C') OR kind NOT IN ('carg', 'pass')
                        OR rtrim(status, ' ') NOT IN ('use', 'dec') THEN 'check'
                   WHEN NOT (kind = 'carg' AND typeid IS NOT NULL AND tonnage IS NOT NULL AND b IS NOT NULL
                             OR kind = 'pass' AND typeid IS NULL AND tonnage IS NULL AND b IS NULL) THEN 'subtype' END AS reason
    FROM ship_rows
), cabin_judged AS (
    SELECT *, round(transpcost * 1.075, 2) AS a,
           CASE WHEN abs(round(transpcost * 1.075, 2)) >= 1000000 THEN 'overflow'
                WHEN code IS NULL OR name IS NULL OR seats IS NULL OR transpcost IS NULL THEN 'not_null'
                WHEN seats NOT BETWEEN 1 AND 4 OR round(transpcost * 1.075, 2) <= 0 THEN 'check' END AS reason
    FROM refcode WHERE codeset = 'cabintype'
), tariffs AS (
    SELECT 'port' AS "table", portid AS row_key, 'staycost' AS "column", staycost AS old, a AS new, reason FROM port_judged
    UNION ALL SELECT 'port', portid, 'unloadcost', unloadcost, b, reason FROM port_judged
    UNION ALL SELECT 'ship', shipid, 'servcost', servcost, a, reason FROM ship_judged
    UNION ALL SELECT 'ship', shipid, 'transpcost', transpcost, b, reason FROM ship_judged
    UNION ALL SELECT 'cabintype', code, 'transpcost', transpcost, a, reason FROM cabin_judged
)
SELECT "table", row_key, "column", CAST(old AS DECIMAL(12,3)) AS old_value, CAST(new AS DECIMAL(12,3)) AS new_value,
       reason IS NULL AS accepted, reason
FROM tariffs WHERE old IS NOT NULL
