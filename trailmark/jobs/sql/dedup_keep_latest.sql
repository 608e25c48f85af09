-- Paths are lower-cased with Unicode default case mapping, which DuckDB's lower() lacks for
-- two cases: capital dotted I gives i + combining dot, and a word-final capital sigma gives final sigma.
WITH cleaned AS (
    SELECT event_id, coalesce(user_id, 'ANONYMOUS') AS user_id,
        timezone('UTC', CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) AS event_timestamp,
        event_type, lower(regexp_replace(regexp_replace(page_path, 'İ', 'i̇', 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS page_path, device AS device_type, duration_seconds
    FROM raw_events WHERE event_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_timestamp DESC NULLS LAST, user_id ASC NULLS LAST, event_type ASC NULLS LAST,
            page_path ASC NULLS LAST, device_type ASC NULLS LAST, duration_seconds ASC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT event_id, user_id, event_timestamp, event_type, page_path, device_type, duration_seconds FROM ranked WHERE rn = 1
