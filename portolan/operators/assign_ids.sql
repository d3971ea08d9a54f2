-- New manifest calls numbered in call order after the largest stored manifest id.
SELECT request_seq,
       (SELECT coalesce(max(manifestid), 0) FROM shipmanifest)
       + row_number() OVER (ORDER BY request_seq) AS manifestid
FROM (SELECT DISTINCT request_seq FROM booking_request WHERE kind = 'manifest')
