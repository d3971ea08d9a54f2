-- Text values longer than their declared limit (code points, trailing spaces not counted).
WITH lim(tbl, codeset, col, n) AS (VALUES
    ('refcode', 'country', 'name', 30), ('refcode', 'cargotype', 'name', 50),
    ('refcode', 'cabintype', 'name', 40), ('refcode', 'decommissionreason', 'name', 200)),
v AS (
    SELECT 'refcode' AS "table", concat_ws('|', r.codeset, CAST(r.code AS VARCHAR)) AS row_key,
           'name' AS "column", length(rtrim(r.name)) AS len, l.n
    FROM refcode r JOIN lim l ON l.codeset = r.codeset
    UNION ALL SELECT 'port', CAST(portid AS VARCHAR), 'portname', length(rtrim(portname)), 200 FROM port
    UNION ALL SELECT 'captain', CAST(captainid AS VARCHAR), 'lname', length(rtrim(lname)), 30 FROM captain
    UNION ALL SELECT 'captain', CAST(captainid AS VARCHAR), 'fname', length(rtrim(fname)), 30 FROM captain
    UNION ALL SELECT 'captain', CAST(captainid AS VARCHAR), 'patr', length(rtrim(patr)), 30 FROM captain
    UNION ALL SELECT 'client', CAST(clientid AS VARCHAR), 'lname', length(rtrim(lname)), 30 FROM client
    UNION ALL SELECT 'client', CAST(clientid AS VARCHAR), 'fname', length(rtrim(fname)), 30 FROM client
    UNION ALL SELECT 'client', CAST(clientid AS VARCHAR), 'patr', length(rtrim(patr)), 30 FROM client
    UNION ALL SELECT 'client', CAST(clientid AS VARCHAR), 'photo', length(rtrim(photo)), 500 FROM client
    UNION ALL SELECT 'ship', CAST(shipid AS VARCHAR), 'shipname', length(rtrim(shipname)), 30 FROM ship
    UNION ALL SELECT 'ship', CAST(shipid AS VARCHAR), 'shiptype', length(rtrim(shiptype)), 4 FROM ship
    UNION ALL SELECT 'ship', CAST(shipid AS VARCHAR), 'status', length(rtrim(status)), 3 FROM ship
    UNION ALL SELECT 'ship', CAST(shipid AS VARCHAR), 'shiprank', length(rtrim(shiprank)), 1 FROM ship
)
SELECT "table", row_key, "column", CAST(len AS INTEGER) AS length FROM v WHERE len > n
