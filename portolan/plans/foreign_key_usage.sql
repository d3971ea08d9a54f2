-- Child rows for each value of the parent table of every foreign key; nested rows count as rows.
WITH cabin AS (SELECT shipid, unnest(cabins, recursive := true) FROM ship),
act AS (SELECT shipid, decommission.reasonid AS reasonid FROM ship WHERE decommission IS NOT NULL),
item AS (SELECT manifestid, unnest(items, recursive := true) FROM shipmanifest),
parents AS (
    SELECT 'port_countrycode_fkey' AS "constraint", CAST(code AS VARCHAR) AS parent_key FROM refcode WHERE codeset = 'country'
    UNION ALL SELECT 'portincruise_cruiseid_fkey' AS "constraint", CAST(cruiseid AS VARCHAR) AS parent_key FROM cruise
    UNION ALL SELECT 'portincruise_portid_fkey' AS "constraint", CAST(portid AS VARCHAR) AS parent_key FROM port
    UNION ALL SELECT 'cargo_typeid_fkey' AS "constraint", CAST(code AS VARCHAR) AS parent_key FROM refcode WHERE codeset = 'cargotype'
    UNION ALL SELECT 'ship_typeid_fkey' AS "constraint", CAST(code AS VARCHAR) AS parent_key FROM refcode WHERE codeset = 'cargotype'
    UNION ALL SELECT 'shipincruise_captainid_fkey' AS "constraint", CAST(captainid AS VARCHAR) AS parent_key FROM captain
    UNION ALL SELECT 'shipincruise_cruiseid_fkey' AS "constraint", CAST(cruiseid AS VARCHAR) AS parent_key FROM cruise
    UNION ALL SELECT 'shipincruise_shipid_fkey' AS "constraint", CAST(shipid AS VARCHAR) AS parent_key FROM ship
    UNION ALL SELECT 'shipmanifest_clientid_fkey' AS "constraint", CAST(clientid AS VARCHAR) AS parent_key FROM client
    UNION ALL SELECT 'shipmanifest_fromport_fkey' AS "constraint", CAST(numberincruise AS VARCHAR) AS parent_key FROM portincruise
    UNION ALL SELECT 'shipmanifest_shipid_fkey' AS "constraint", CAST(shipid AS VARCHAR) AS parent_key FROM ship
    UNION ALL SELECT 'shipmanifest_toport_fkey' AS "constraint", CAST(numberincruise AS VARCHAR) AS parent_key FROM portincruise
    UNION ALL SELECT 'shipmanifestrow_cargoid_fkey' AS "constraint", CAST(cargoid AS VARCHAR) AS parent_key FROM cargo
    UNION ALL SELECT 'shipmanifestrow_manifestid_fkey' AS "constraint", CAST(manifestid AS VARCHAR) AS parent_key FROM shipmanifest
    UNION ALL SELECT 'actofdecommission_reasonid_fkey' AS "constraint", CAST(code AS VARCHAR) AS parent_key FROM refcode WHERE codeset = 'decommissionreason'
    UNION ALL SELECT 'actofdecommission_shipid_fkey' AS "constraint", CAST(shipid AS VARCHAR) AS parent_key FROM ship
    UNION ALL SELECT 'cabin_shipid_fkey' AS "constraint", CAST(shipid AS VARCHAR) AS parent_key FROM ship
    UNION ALL SELECT 'cabin_typeid_fkey' AS "constraint", CAST(code AS VARCHAR) AS parent_key FROM refcode WHERE codeset = 'cabintype'
    UNION ALL SELECT 'ticket_clientid_fkey' AS "constraint", CAST(clientid AS VARCHAR) AS parent_key FROM client
    UNION ALL SELECT 'ticket_fromport_fkey' AS "constraint", CAST(numberincruise AS VARCHAR) AS parent_key FROM portincruise
    UNION ALL SELECT 'ticket_toport_fkey' AS "constraint", CAST(numberincruise AS VARCHAR) AS parent_key FROM portincruise
    UNION ALL SELECT 'ticket_shipid_cabinid_fkey' AS "constraint", CAST(shipid AS VARCHAR) || '|' || CAST(cabinid AS VARCHAR) AS parent_key FROM cabin
), children AS (
    SELECT 'port_countrycode_fkey' AS "constraint", CAST(countrycode AS VARCHAR) AS parent_key FROM port
    UNION ALL SELECT 'portincruise_cruiseid_fkey' AS "constraint", CAST(cruiseid AS VARCHAR) AS parent_key FROM portincruise
    UNION ALL SELECT 'portincruise_portid_fkey' AS "constraint", CAST(portid AS VARCHAR) AS parent_key FROM portincruise
    UNION ALL SELECT 'cargo_typeid_fkey' AS "constraint", CAST(typeid AS VARCHAR) AS parent_key FROM cargo
    UNION ALL SELECT 'ship_typeid_fkey' AS "constraint", CAST(typeid AS VARCHAR) AS parent_key FROM ship
    UNION ALL SELECT 'shipincruise_captainid_fkey' AS "constraint", CAST(captainid AS VARCHAR) AS parent_key FROM shipincruise
    UNION ALL SELECT 'shipincruise_cruiseid_fkey' AS "constraint", CAST(cruiseid AS VARCHAR) AS parent_key FROM shipincruise
    UNION ALL SELECT 'shipincruise_shipid_fkey' AS "constraint", CAST(shipid AS VARCHAR) AS parent_key FROM shipincruise
    UNION ALL SELECT 'shipmanifest_clientid_fkey' AS "constraint", CAST(clientid AS VARCHAR) AS parent_key FROM shipmanifest
    UNION ALL SELECT 'shipmanifest_fromport_fkey' AS "constraint", CAST(fromport AS VARCHAR) AS parent_key FROM shipmanifest
    UNION ALL SELECT 'shipmanifest_shipid_fkey' AS "constraint", CAST(shipid AS VARCHAR) AS parent_key FROM shipmanifest
    UNION ALL SELECT 'shipmanifest_toport_fkey' AS "constraint", CAST(toport AS VARCHAR) AS parent_key FROM shipmanifest
    UNION ALL SELECT 'shipmanifestrow_cargoid_fkey' AS "constraint", CAST(cargoid AS VARCHAR) AS parent_key FROM item
    UNION ALL SELECT 'shipmanifestrow_manifestid_fkey' AS "constraint", CAST(manifestid AS VARCHAR) AS parent_key FROM item
    UNION ALL SELECT 'actofdecommission_reasonid_fkey' AS "constraint", CAST(reasonid AS VARCHAR) AS parent_key FROM act
    UNION ALL SELECT 'actofdecommission_shipid_fkey' AS "constraint", CAST(shipid AS VARCHAR) AS parent_key FROM act
    UNION ALL SELECT 'cabin_shipid_fkey' AS "constraint", CAST(shipid AS VARCHAR) AS parent_key FROM cabin
    UNION ALL SELECT 'cabin_typeid_fkey' AS "constraint", CAST(typeid AS VARCHAR) AS parent_key FROM cabin
    UNION ALL SELECT 'ticket_clientid_fkey' AS "constraint", CAST(clientid AS VARCHAR) AS parent_key FROM ticket
    UNION ALL SELECT 'ticket_fromport_fkey' AS "constraint", CAST(fromport AS VARCHAR) AS parent_key FROM ticket
    UNION ALL SELECT 'ticket_toport_fkey' AS "constraint", CAST(toport AS VARCHAR) AS parent_key FROM ticket
    UNION ALL SELECT 'ticket_shipid_cabinid_fkey' AS "constraint", CAST(shipid AS VARCHAR) || '|' || CAST(cabinid AS VARCHAR) AS parent_key FROM ticket
)
SELECT p."constraint", p.parent_key, count(c.parent_key) AS children
FROM (SELECT DISTINCT * FROM parents WHERE parent_key IS NOT NULL) p LEFT JOIN children c USING ("constraint", parent_key)
GROUP BY ALL
