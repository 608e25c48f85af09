WITH versions AS (
    SELECT object_key, dt, count(*) AS n FROM raw_events
    GROUP BY object_key, dt, event_id, user_id, "timestamp", event_type, page_path, device, duration_seconds
)
SELECT dt, object_key, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS copies
FROM versions GROUP BY object_key, dt HAVING sum(n) > count(*)
