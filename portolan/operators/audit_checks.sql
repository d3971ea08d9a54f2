-- One row per row and declared rule it breaks; NULL passes.
SELECT 'port' AS "table", 'port_latitude_check' AS "constraint", CAST(portid AS VARCHAR) AS row_key FROM port WHERE NOT coalesce(latitude >= -90 AND latitude <= 90, TRUE)
UNION ALL
SELECT 'port' AS "table", 'port_longitude_check' AS "constraint", CAST(portid AS VARCHAR) AS row_key FROM port WHERE NOT coalesce(longitude >= -180 AND longitude <= 180, TRUE)
UNION ALL
SELECT 'port' AS "table", 'port_staycost_check' AS "constraint", CAST(portid AS VARCHAR) AS row_key FROM port WHERE NOT coalesce(staycost > 0, TRUE)
UNION ALL
SELECT 'port' AS "table", 'port_unloadcost_check' AS "constraint", CAST(portid AS VARCHAR) AS row_key FROM port WHERE NOT coalesce(unloadcost > 0, TRUE)
UNION ALL
SELECT 'cruise' AS "table", 'cruise_check' AS "constraint", CAST(cruiseid AS VARCHAR) AS row_key FROM cruise WHERE NOT coalesce(ardate > depdate, TRUE)
UNION ALL
SELECT 'cruise' AS "table", 'cruise_distance_check' AS "constraint", CAST(cruiseid AS VARCHAR) AS row_key FROM cruise WHERE NOT coalesce(distance > 0, TRUE)
UNION ALL
SELECT 'cruise' AS "table", 'cruise_warships_check' AS "constraint", CAST(cruiseid AS VARCHAR) AS row_key FROM cruise WHERE NOT coalesce(warships < 21 AND warships >= 0, TRUE)
UNION ALL
SELECT 'captain' AS "table", 'captain_pasnumber_check' AS "constraint", CAST(captainid AS VARCHAR) AS row_key FROM captain WHERE NOT coalesce(pasnumber >= 100000 AND pasnumber <= 999999, TRUE)
UNION ALL
SELECT 'captain' AS "table", 'captain_passeries_check' AS "constraint", CAST(captainid AS VARCHAR) AS row_key FROM captain WHERE NOT coalesce(passeries >= 1000 AND passeries <= 9999, TRUE)
UNION ALL
SELECT 'captain' AS "table", 'captain_seniority_check' AS "constraint", CAST(captainid AS VARCHAR) AS row_key FROM captain WHERE NOT coalesce(seniority >= 0, TRUE)
UNION ALL
SELECT 'cargotype' AS "table", 'cargotype_costcoef_check' AS "constraint", concat_ws('|', codeset, CAST(code AS VARCHAR)) AS row_key FROM (SELECT * FROM refcode WHERE codeset = 'cargotype') WHERE NOT coalesce(costcoef >= 0, TRUE)
UNION ALL
SELECT 'ship' AS "table", 'ship_servcost_check' AS "constraint", CAST(shipid AS VARCHAR) AS row_key FROM ship WHERE NOT coalesce(servcost > 0, TRUE)
UNION ALL
SELECT 'ship' AS "table", 'ship_shiprank_check' AS "constraint", CAST(shipid AS VARCHAR) AS row_key FROM ship WHERE NOT coalesce(rtrim(shiprank) IN ('A', 'B', 'C'), TRUE)
UNION ALL
SELECT 'ship' AS "table", 'ship_shiptype_check' AS "constraint", CAST(shipid AS VARCHAR) AS row_key FROM ship WHERE NOT coalesce(rtrim(shiptype) IN ('carg', 'pass'), TRUE)
UNION ALL
SELECT 'ship' AS "table", 'ship_status_check' AS "constraint", CAST(shipid AS VARCHAR) AS row_key FROM ship WHERE NOT coalesce(rtrim(status) IN ('use', 'dec'), TRUE)
UNION ALL
SELECT 'ship' AS "table", 'ship_tonnage_check' AS "constraint", CAST(shipid AS VARCHAR) AS row_key FROM ship WHERE NOT coalesce(tonnage > 0, TRUE)
UNION ALL
SELECT 'ship' AS "table", 'ship_transpcost_check' AS "constraint", CAST(shipid AS VARCHAR) AS row_key FROM ship WHERE NOT coalesce(transpcost > 0, TRUE)
UNION ALL
SELECT 'client' AS "table", 'client_pasnumber_check1' AS "constraint", CAST(clientid AS VARCHAR) AS row_key FROM client WHERE NOT coalesce(pasnumber >= 100000 AND pasnumber <= 999999, TRUE)
UNION ALL
SELECT 'client' AS "table", 'client_passeries_check' AS "constraint", CAST(clientid AS VARCHAR) AS row_key FROM client WHERE NOT coalesce(passeries >= 1000 AND passeries <= 9999, TRUE)
UNION ALL
SELECT 'shipmanifest' AS "table", 'shipmanifest_totalcost_check' AS "constraint", CAST(manifestid AS VARCHAR) AS row_key FROM shipmanifest WHERE NOT coalesce(totalcost > 0, TRUE)
UNION ALL
SELECT 'shipmanifestrow' AS "table", 'shipmanifestrow_weight_check' AS "constraint", concat_ws('|', CAST(manifestid AS VARCHAR), CAST(position AS VARCHAR)) AS row_key FROM (SELECT manifestid, i.position AS position, i.item.cargoid AS cargoid, i.item.weight AS weight FROM (SELECT manifestid, unnest(list_transform(items, lambda x, k: {'item': x, 'position': k})) AS i FROM shipmanifest)) WHERE NOT coalesce(weight > 0, TRUE)
UNION ALL
SELECT 'cabintype' AS "table", 'cabintype_seats_check' AS "constraint", concat_ws('|', codeset, CAST(code AS VARCHAR)) AS row_key FROM (SELECT * FROM refcode WHERE codeset = 'cabintype') WHERE NOT coalesce(seats > 0 AND seats < 5, TRUE)
UNION ALL
SELECT 'cabintype' AS "table", 'cabintype_transpcost_check' AS "constraint", concat_ws('|', codeset, CAST(code AS VARCHAR)) AS row_key FROM (SELECT * FROM refcode WHERE codeset = 'cabintype') WHERE NOT coalesce(transpcost > 0, TRUE)
UNION ALL
SELECT 'cabin' AS "table", 'cabin_cabinid_check' AS "constraint", concat_ws('|', CAST(shipid AS VARCHAR), CAST(cabinid AS VARCHAR)) AS row_key FROM (SELECT shipid, c.cabinid AS cabinid, c.typeid AS typeid FROM (SELECT shipid, unnest(cabins) AS c FROM ship)) WHERE NOT coalesce(cabinid > 0, TRUE)
UNION ALL
SELECT 'ticket' AS "table", 'ticket_ticketcost_check' AS "constraint", CAST(ticketid AS VARCHAR) AS row_key FROM ticket WHERE NOT coalesce(ticketcost > 0, TRUE)
