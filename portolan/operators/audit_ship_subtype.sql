-- Ships whose type disagrees with the cargo-only columns.
SELECT shipid, shiptype, typeid, tonnage, transpcost FROM ship
WHERE NOT coalesce(
    (rtrim(shiptype) = 'carg' AND typeid IS NOT NULL AND tonnage IS NOT NULL AND transpcost IS NOT NULL)
    OR (rtrim(shiptype) = 'pass' AND typeid IS NULL AND tonnage IS NULL AND transpcost IS NULL), FALSE)
