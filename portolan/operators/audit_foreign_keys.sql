-- Child rows whose non-NULL reference has no parent.
SELECT 'port' AS "table", 'port_countrycode_fkey' AS "constraint", (SELECT CAST(portid AS VARCHAR)) AS row_key, CAST(c.countrycode AS VARCHAR) AS missing FROM port c WHERE c.countrycode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT * FROM refcode WHERE codeset = 'country') p WHERE p.code = c.countrycode)
UNION ALL
SELECT 'portincruise' AS "table", 'portincruise_cruiseid_fkey' AS "constraint", (SELECT CAST(numberincruise AS VARCHAR)) AS row_key, CAST(c.cruiseid AS VARCHAR) AS missing FROM portincruise c WHERE c.cruiseid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cruise p WHERE p.cruiseid = c.cruiseid)
UNION ALL
SELECT 'portincruise' AS "table", 'portincruise_portid_fkey' AS "constraint", (SELECT CAST(numberincruise AS VARCHAR)) AS row_key, CAST(c.portid AS VARCHAR) AS missing FROM portincruise c WHERE c.portid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM port p WHERE p.portid = c.portid)
UNION ALL
SELECT 'cargo' AS "table", 'cargo_typeid_fkey' AS "constraint", (SELECT CAST(cargoid AS VARCHAR)) AS row_key, CAST(c.typeid AS VARCHAR) AS missing FROM cargo c WHERE c.typeid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT * FROM refcode WHERE codeset = 'cargotype') p WHERE p.code = c.typeid)
UNION ALL
SELECT 'ship' AS "table", 'ship_typeid_fkey' AS "constraint", (SELECT CAST(shipid AS VARCHAR)) AS row_key, CAST(c.typeid AS VARCHAR) AS missing FROM ship c WHERE c.typeid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT * FROM refcode WHERE codeset = 'cargotype') p WHERE p.code = c.typeid)
UNION ALL
SELECT 'shipincruise' AS "table", 'shipincruise_captainid_fkey' AS "constraint", (SELECT CAST(cruiseid AS VARCHAR)) AS row_key, CAST(c.captainid AS VARCHAR) AS missing FROM shipincruise c WHERE c.captainid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM captain p WHERE p.captainid = c.captainid)
UNION ALL
SELECT 'shipincruise' AS "table", 'shipincruise_cruiseid_fkey' AS "constraint", (SELECT CAST(cruiseid AS VARCHAR)) AS row_key, CAST(c.cruiseid AS VARCHAR) AS missing FROM shipincruise c WHERE c.cruiseid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cruise p WHERE p.cruiseid = c.cruiseid)
UNION ALL
SELECT 'shipincruise' AS "table", 'shipincruise_shipid_fkey' AS "constraint", (SELECT CAST(cruiseid AS VARCHAR)) AS row_key, CAST(c.shipid AS VARCHAR) AS missing FROM shipincruise c WHERE c.shipid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ship p WHERE p.shipid = c.shipid)
UNION ALL
SELECT 'shipmanifest' AS "table", 'shipmanifest_clientid_fkey' AS "constraint", (SELECT CAST(manifestid AS VARCHAR)) AS row_key, CAST(c.clientid AS VARCHAR) AS missing FROM shipmanifest c WHERE c.clientid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.clientid = c.clientid)
UNION ALL
SELECT 'shipmanifest' AS "table", 'shipmanifest_fromport_fkey' AS "constraint", (SELECT CAST(manifestid AS VARCHAR)) AS row_key, CAST(c.fromport AS VARCHAR) AS missing FROM shipmanifest c WHERE c.fromport IS NOT NULL AND NOT EXISTS (SELECT 1 FROM portincruise p WHERE p.numberincruise = c.fromport)
UNION ALL
SELECT 'shipmanifest' AS "table", 'shipmanifest_shipid_fkey' AS "constraint", (SELECT CAST(manifestid AS VARCHAR)) AS row_key, CAST(c.shipid AS VARCHAR) AS missing FROM shipmanifest c WHERE c.shipid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ship p WHERE p.shipid = c.shipid)
UNION ALL
SELECT 'shipmanifest' AS "table", 'shipmanifest_toport_fkey' AS "constraint", (SELECT CAST(manifestid AS VARCHAR)) AS row_key, CAST(c.toport AS VARCHAR) AS missing FROM shipmanifest c WHERE c.toport IS NOT NULL AND NOT EXISTS (SELECT 1 FROM portincruise p WHERE p.numberincruise = c.toport)
UNION ALL
SELECT 'shipmanifestrow' AS "table", 'shipmanifestrow_cargoid_fkey' AS "constraint", (SELECT concat_ws('|', CAST(manifestid AS VARCHAR), CAST(position AS VARCHAR))) AS row_key, CAST(c.cargoid AS VARCHAR) AS missing FROM (SELECT manifestid, i.position AS position, i.item.cargoid AS cargoid, i.item.weight AS weight FROM (SELECT manifestid, unnest(list_transform(items, lambda x, k: {'item': x, 'position': k})) AS i FROM shipmanifest)) c WHERE c.cargoid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cargo p WHERE p.cargoid = c.cargoid)
UNION ALL
SELECT 'shipmanifestrow' AS "table", 'shipmanifestrow_manifestid_fkey' AS "constraint", (SELECT concat_ws('|', CAST(manifestid AS VARCHAR), CAST(position AS VARCHAR))) AS row_key, CAST(c.manifestid AS VARCHAR) AS missing FROM (SELECT manifestid, i.position AS position, i.item.cargoid AS cargoid, i.item.weight AS weight FROM (SELECT manifestid, unnest(list_transform(items, lambda x, k: {'item': x, 'position': k})) AS i FROM shipmanifest)) c WHERE c.manifestid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipmanifest p WHERE p.manifestid = c.manifestid)
UNION ALL
SELECT 'actofdecommission' AS "table", 'actofdecommission_reasonid_fkey' AS "constraint", (SELECT CAST(actid AS VARCHAR)) AS row_key, CAST(c.reasonid AS VARCHAR) AS missing FROM (SELECT decommission.actid AS actid, shipid, decommission.decommissiondate AS decommissiondate, decommission.reasonid AS reasonid FROM ship WHERE decommission IS NOT NULL) c WHERE c.reasonid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT * FROM refcode WHERE codeset = 'decommissionreason') p WHERE p.code = c.reasonid)
UNION ALL
SELECT 'actofdecommission' AS "table", 'actofdecommission_shipid_fkey' AS "constraint", (SELECT CAST(actid AS VARCHAR)) AS row_key, CAST(c.shipid AS VARCHAR) AS missing FROM (SELECT decommission.actid AS actid, shipid, decommission.decommissiondate AS decommissiondate, decommission.reasonid AS reasonid FROM ship WHERE decommission IS NOT NULL) c WHERE c.shipid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ship p WHERE p.shipid = c.shipid)
UNION ALL
SELECT 'cabin' AS "table", 'cabin_shipid_fkey' AS "constraint", (SELECT concat_ws('|', CAST(shipid AS VARCHAR), CAST(cabinid AS VARCHAR))) AS row_key, CAST(c.shipid AS VARCHAR) AS missing FROM (SELECT shipid, c.cabinid AS cabinid, c.typeid AS typeid FROM (SELECT shipid, unnest(cabins) AS c FROM ship)) c WHERE c.shipid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ship p WHERE p.shipid = c.shipid)
UNION ALL
SELECT 'cabin' AS "table", 'cabin_typeid_fkey' AS "constraint", (SELECT concat_ws('|', CAST(shipid AS VARCHAR), CAST(cabinid AS VARCHAR))) AS row_key, CAST(c.typeid AS VARCHAR) AS missing FROM (SELECT shipid, c.cabinid AS cabinid, c.typeid AS typeid FROM (SELECT shipid, unnest(cabins) AS c FROM ship)) c WHERE c.typeid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT * FROM refcode WHERE codeset = 'cabintype') p WHERE p.code = c.typeid)
UNION ALL
SELECT 'ticket' AS "table", 'ticket_clientid_fkey' AS "constraint", (SELECT CAST(ticketid AS VARCHAR)) AS row_key, CAST(c.clientid AS VARCHAR) AS missing FROM ticket c WHERE c.clientid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.clientid = c.clientid)
UNION ALL
SELECT 'ticket' AS "table", 'ticket_fromport_fkey' AS "constraint", (SELECT CAST(ticketid AS VARCHAR)) AS row_key, CAST(c.fromport AS VARCHAR) AS missing FROM ticket c WHERE c.fromport IS NOT NULL AND NOT EXISTS (SELECT 1 FROM portincruise p WHERE p.numberincruise = c.fromport)
UNION ALL
SELECT 'ticket' AS "table", 'ticket_toport_fkey' AS "constraint", (SELECT CAST(ticketid AS VARCHAR)) AS row_key, CAST(c.toport AS VARCHAR) AS missing FROM ticket c WHERE c.toport IS NOT NULL AND NOT EXISTS (SELECT 1 FROM portincruise p WHERE p.numberincruise = c.toport)
UNION ALL
SELECT 'ticket' AS "table", 'ticket_shipid_cabinid_fkey' AS "constraint", (SELECT CAST(ticketid AS VARCHAR)) AS row_key, concat_ws('|', CAST(c.shipid AS VARCHAR), CAST(c.cabinid AS VARCHAR)) AS missing FROM ticket c WHERE c.shipid IS NOT NULL AND c.cabinid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT shipid, c.cabinid AS cabinid, c.typeid AS typeid FROM (SELECT shipid, unnest(cabins) AS c FROM ship)) p WHERE p.shipid = c.shipid AND p.cabinid = c.cabinid)
