-- Retiring ships that carry a decommission act, each change re-validated.
WITH c AS (
    SELECT shipid, status AS old_status, servcost, shiprank, shiptype, 'dec' AS status, tonnage,
           transpcost, typeid
    FROM ship
    WHERE decommission IS NOT NULL AND NOT coalesce(rtrim(status) = 'dec', FALSE)
), j AS (
    SELECT *, CASE
        WHEN NOT (coalesce(servcost > 0, TRUE) AND coalesce(rtrim(shiprank) IN ('A', 'B', 'C'), TRUE)
                  AND coalesce(rtrim(shiptype) IN ('carg', 'pass'), TRUE)
                  AND coalesce(tonnage > 0, TRUE) AND coalesce(transpcost > 0, TRUE)) THEN 'check'
        WHEN NOT coalesce((rtrim(shiptype) = 'carg' AND typeid IS NOT NULL AND tonnage IS NOT NULL
                           AND transpcost IS NOT NULL)
                          OR (rtrim(shiptype) = 'pass' AND typeid IS NULL AND tonnage IS NULL
                              AND transpcost IS NULL), FALSE) THEN 'subtype' END AS reason
    FROM c
)
SELECT shipid, old_status, reason IS NULL AS accepted, reason FROM j
