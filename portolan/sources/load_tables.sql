-- Rows written per logical table: code lists by code set, nested rows by element.
SELECT codeset AS "table", count(*) AS rows FROM refcode
WHERE codeset IN ('country', 'cargotype', 'cabintype', 'decommissionreason') GROUP BY codeset
UNION ALL SELECT 'port', count(*) FROM port
UNION ALL SELECT 'cargo', count(*) FROM cargo
UNION ALL SELECT 'captain', count(*) FROM captain
UNION ALL SELECT 'client', count(*) FROM client
UNION ALL SELECT 'ship', count(*) FROM ship
UNION ALL SELECT 'cabin', count(*) FROM (SELECT unnest(cabins) FROM ship)
UNION ALL SELECT 'actofdecommission', count(decommission) FROM ship
UNION ALL SELECT 'cruise', count(*) FROM cruise
UNION ALL SELECT 'portincruise', count(*) FROM portincruise
UNION ALL SELECT 'shipincruise', count(*) FROM shipincruise
UNION ALL SELECT 'ticket', count(*) FROM ticket
UNION ALL SELECT 'shipmanifest', count(*) FROM shipmanifest
UNION ALL SELECT 'shipmanifestrow', coalesce(sum(len(items)), 0) FROM shipmanifest
UNION ALL SELECT 'booking_request', count(*) FROM booking_request
