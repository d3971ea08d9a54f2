-- Primary-key values held by more than one row.
SELECT 'country' AS "table", 'country_pkey' AS "constraint", CAST(code AS VARCHAR) AS key_value, count(*) AS copies FROM (SELECT * FROM refcode WHERE codeset = 'country') GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'port' AS "table", 'port_pkey' AS "constraint", CAST(portid AS VARCHAR) AS key_value, count(*) AS copies FROM port GROUP BY portid HAVING count(*) > 1
UNION ALL
SELECT 'cruise' AS "table", 'cruise_pkey' AS "constraint", CAST(cruiseid AS VARCHAR) AS key_value, count(*) AS copies FROM cruise GROUP BY cruiseid HAVING count(*) > 1
UNION ALL
SELECT 'portincruise' AS "table", 'portincruise_pkey' AS "constraint", CAST(numberincruise AS VARCHAR) AS key_value, count(*) AS copies FROM portincruise GROUP BY numberincruise HAVING count(*) > 1
UNION ALL
SELECT 'captain' AS "table", 'captain_pkey' AS "constraint", CAST(captainid AS VARCHAR) AS key_value, count(*) AS copies FROM captain GROUP BY captainid HAVING count(*) > 1
UNION ALL
SELECT 'cargotype' AS "table", 'cargotype_pkey' AS "constraint", CAST(code AS VARCHAR) AS key_value, count(*) AS copies FROM (SELECT * FROM refcode WHERE codeset = 'cargotype') GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'cargo' AS "table", 'cargo_pkey' AS "constraint", CAST(cargoid AS VARCHAR) AS key_value, count(*) AS copies FROM cargo GROUP BY cargoid HAVING count(*) > 1
UNION ALL
SELECT 'ship' AS "table", 'ship_pkey' AS "constraint", CAST(shipid AS VARCHAR) AS key_value, count(*) AS copies FROM ship GROUP BY shipid HAVING count(*) > 1
UNION ALL
SELECT 'shipincruise' AS "table", 'shipincruise_pkey' AS "constraint", concat_ws('|', CAST(cruiseid AS VARCHAR), CAST(shipid AS VARCHAR)) AS key_value, count(*) AS copies FROM shipincruise GROUP BY cruiseid, shipid HAVING count(*) > 1
UNION ALL
SELECT 'client' AS "table", 'client_pkey' AS "constraint", CAST(clientid AS VARCHAR) AS key_value, count(*) AS copies FROM client GROUP BY clientid HAVING count(*) > 1
UNION ALL
SELECT 'shipmanifest' AS "table", 'shipmanifest_pkey' AS "constraint", CAST(manifestid AS VARCHAR) AS key_value, count(*) AS copies FROM shipmanifest GROUP BY manifestid HAVING count(*) > 1
UNION ALL
SELECT 'decommissionreason' AS "table", 'decommissionreason_pkey' AS "constraint", CAST(code AS VARCHAR) AS key_value, count(*) AS copies FROM (SELECT * FROM refcode WHERE codeset = 'decommissionreason') GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'actofdecommission' AS "table", 'actofdecommission_pkey' AS "constraint", concat_ws('|', CAST(actid AS VARCHAR), CAST(shipid AS VARCHAR)) AS key_value, count(*) AS copies FROM (SELECT decommission.actid AS actid, shipid, decommission.decommissiondate AS decommissiondate, decommission.reasonid AS reasonid FROM ship WHERE decommission IS NOT NULL) GROUP BY actid, shipid HAVING count(*) > 1
UNION ALL
SELECT 'cabintype' AS "table", 'cabintype_pkey' AS "constraint", CAST(code AS VARCHAR) AS key_value, count(*) AS copies FROM (SELECT * FROM refcode WHERE codeset = 'cabintype') GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'cabin' AS "table", 'cabin_pkey' AS "constraint", concat_ws('|', CAST(shipid AS VARCHAR), CAST(cabinid AS VARCHAR)) AS key_value, count(*) AS copies FROM (SELECT shipid, c.cabinid AS cabinid, c.typeid AS typeid FROM (SELECT shipid, unnest(cabins) AS c FROM ship)) GROUP BY shipid, cabinid HAVING count(*) > 1
UNION ALL
SELECT 'ticket' AS "table", 'ticket_pkey' AS "constraint", CAST(ticketid AS VARCHAR) AS key_value, count(*) AS copies FROM ticket GROUP BY ticketid HAVING count(*) > 1
