WITH lake AS (SELECT DISTINCT object_key FROM raw_events WHERE object_key IS NOT NULL),
log AS (SELECT DISTINCT object_key FROM gateway_requests WHERE status = 200 AND object_key IS NOT NULL)
SELECT object_key, 'lake_only' AS side FROM lake WHERE object_key NOT IN (SELECT object_key FROM log)
UNION ALL
SELECT object_key, 'log_only' FROM log WHERE object_key NOT IN (SELECT object_key FROM lake)
