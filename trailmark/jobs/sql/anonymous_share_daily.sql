-- Paths are lower-cased with Unicode default case mapping, which DuckDB's lower() lacks for
-- two cases: capital dotted I gives i + combining dot, and a word-final capital sigma gives final sigma.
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
),
pageviews AS (
    SELECT *, coalesce(duration_seconds > 30, false) AS is_high_engagement,
        lower(split_part(page_path, '/', 2)) AS primary_category,
        CAST(event_timestamp AS DATE) AS event_date
    FROM staging WHERE event_id IS NOT NULL
)
SELECT event_date, count(*) AS events, count_if(coalesce(user_id = 'ANONYMOUS', false)) AS anonymous_events,
    round(CAST(count_if(coalesce(user_id = 'ANONYMOUS', false)) AS DOUBLE) / nullif(count(*), 0) * 100 * 100) / 100 AS anonymous_pct
FROM pageviews GROUP BY event_date
