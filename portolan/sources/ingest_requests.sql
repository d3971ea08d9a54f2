-- One row per distinct call: deliveries, and whether it can be read as its kind.
WITH c AS (
    SELECT request_seq, count(*) AS copies, any_value(kind) AS kind, any_value(clientid) AS clientid,
           any_value(shipid) AS shipid, any_value(fromport) AS fromport, any_value(toport) AS toport,
           any_value(ticketid) AS ticketid, any_value(cabinid) AS cabinid, any_value(cargo) AS cargo
    FROM booking_request GROUP BY request_seq
), j AS (
    SELECT *, coalesce(
        kind NOT IN ('ticket', 'manifest') OR clientid IS NULL OR shipid IS NULL
        OR fromport IS NULL OR toport IS NULL
        OR (kind = 'ticket' AND (ticketid IS NULL OR cabinid IS NULL))
        OR (kind = 'manifest' AND (cargo IS NULL
            OR len(list_filter(cargo, lambda x: x.i IS NULL OR x.w IS NULL)) > 0)), TRUE) AS bad
    FROM c
)
SELECT request_seq, kind, copies, NOT bad AS valid, CASE WHEN bad THEN 'malformed' END AS problem FROM j
