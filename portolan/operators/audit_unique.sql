-- Alternate-key values held by more than one row; NULL parts skipped.
SELECT 'country' AS "table", 'country_countryname_key' AS "constraint", CAST(name AS VARCHAR) AS key_value, count(*) AS copies FROM (SELECT * FROM refcode WHERE codeset = 'country') WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'port' AS "table", 'port_latitude_longitude_key' AS "constraint", concat_ws('|', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR)) AS key_value, count(*) AS copies FROM port WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY latitude, longitude HAVING count(*) > 1
UNION ALL
SELECT 'port' AS "table", 'port_portname_key' AS "constraint", CAST(portname AS VARCHAR) AS key_value, count(*) AS copies FROM port WHERE portname IS NOT NULL GROUP BY portname HAVING count(*) > 1
UNION ALL
SELECT 'captain' AS "table", 'captain_passeries_pasnumber_key' AS "constraint", concat_ws('|', CAST(passeries AS VARCHAR), CAST(pasnumber AS VARCHAR)) AS key_value, count(*) AS copies FROM captain WHERE passeries IS NOT NULL AND pasnumber IS NOT NULL GROUP BY passeries, pasnumber HAVING count(*) > 1
UNION ALL
SELECT 'cargotype' AS "table", 'cargotype_typename_key' AS "constraint", CAST(name AS VARCHAR) AS key_value, count(*) AS copies FROM (SELECT * FROM refcode WHERE codeset = 'cargotype') WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'ship' AS "table", 'ship_shipname_key' AS "constraint", CAST(shipname AS VARCHAR) AS key_value, count(*) AS copies FROM ship WHERE shipname IS NOT NULL GROUP BY shipname HAVING count(*) > 1
UNION ALL
SELECT 'shipincruise' AS "table", 'shipincruise_cruiseid_captainid_key' AS "constraint", concat_ws('|', CAST(cruiseid AS VARCHAR), CAST(captainid AS VARCHAR)) AS key_value, count(*) AS copies FROM shipincruise WHERE cruiseid IS NOT NULL AND captainid IS NOT NULL GROUP BY cruiseid, captainid HAVING count(*) > 1
UNION ALL
SELECT 'client' AS "table", 'client_passeries_pasnumber_key' AS "constraint", concat_ws('|', CAST(passeries AS VARCHAR), CAST(pasnumber AS VARCHAR)) AS key_value, count(*) AS copies FROM client WHERE passeries IS NOT NULL AND pasnumber IS NOT NULL GROUP BY passeries, pasnumber HAVING count(*) > 1
UNION ALL
SELECT 'decommissionreason' AS "table", 'decommissionreason_reasinname_key' AS "constraint", CAST(name AS VARCHAR) AS key_value, count(*) AS copies FROM (SELECT * FROM refcode WHERE codeset = 'decommissionreason') WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'actofdecommission' AS "table", 'actofdecommission_shipid_key' AS "constraint", CAST(shipid AS VARCHAR) AS key_value, count(*) AS copies FROM (SELECT decommission.actid AS actid, shipid, decommission.decommissiondate AS decommissiondate, decommission.reasonid AS reasonid FROM ship WHERE decommission IS NOT NULL) WHERE shipid IS NOT NULL GROUP BY shipid HAVING count(*) > 1
UNION ALL
SELECT 'cabintype' AS "table", 'cabintype_typename_key' AS "constraint", CAST(name AS VARCHAR) AS key_value, count(*) AS copies FROM (SELECT * FROM refcode WHERE codeset = 'cabintype') WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
