WITH objects AS (SELECT object_key, count(*) AS row_count FROM raw_events GROUP BY object_key)
SELECT g.object_key, g.request_id, g.content_length, o.row_count, CAST(g.content_length AS DOUBLE) / o.row_count AS bytes_per_row
FROM gateway_requests g JOIN objects o ON g.object_key = o.object_key
WHERE g.status = 200 AND g.object_key IS NOT NULL
