-- Dense global ordinal of every stop id, and its place within its cruise.
SELECT numberincruise, cruiseid, portid,
       row_number() OVER (ORDER BY numberincruise) AS ordinal,
       row_number() OVER (PARTITION BY cruiseid ORDER BY numberincruise) AS position
FROM portincruise
