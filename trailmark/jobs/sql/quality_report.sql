-- Paths are lower-cased with Unicode default case mapping, which DuckDB's lower() lacks for
-- two cases: capital dotted I gives i + combining dot, and a word-final capital sigma gives final sigma.
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
WITH ranked AS (
    SELECT event_id, user_id, "timestamp", event_type, page_path, device, duration_seconds,
        row_number() OVER (
            PARTITION BY event_id
            ORDER BY "timestamp" ASC NULLS LAST, user_id ASC NULLS LAST, event_type ASC NULLS LAST,
                page_path ASC NULLS LAST, device ASC NULLS LAST, duration_seconds ASC NULLS LAST
        ) AS rn
    FROM raw_events
),
staging AS (
    SELECT event_id, coalesce(user_id, 'ANONYMOUS') AS user_id,
        timezone('UTC', CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) AS event_timestamp,
        event_type, lower(regexp_replace(regexp_replace(page_path, 'İ', 'i̇', 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS page_path, device AS device_type, duration_seconds
    FROM ranked WHERE rn = 1
)
SELECT 'unique' AS check_name, 'event_id' AS column_name,
    (SELECT count(*) FROM (SELECT event_id FROM staging WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'not_null', 'event_id', (SELECT count(*) FROM staging WHERE event_id IS NULL)
UNION ALL SELECT 'not_null', 'user_id', (SELECT count(*) FROM staging WHERE user_id IS NULL)
UNION ALL SELECT 'not_null', 'event_timestamp', (SELECT count(*) FROM staging WHERE event_timestamp IS NULL)
UNION ALL SELECT 'accepted_values', 'device_type',
    (SELECT count(DISTINCT device_type) FROM staging WHERE device_type NOT IN ('desktop', 'mobile', 'tablet'))
)
