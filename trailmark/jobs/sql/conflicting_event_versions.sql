-- Paths are lower-cased with Unicode default case mapping, which DuckDB's lower() lacks for
-- two cases: capital dotted I gives i + combining dot, and a word-final capital sigma gives final sigma.
WITH versions AS (
    SELECT event_id, user_id, "timestamp", event_type, page_path, device, duration_seconds, count(*) AS n
    FROM raw_events WHERE event_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY event_id
            ORDER BY "timestamp" ASC NULLS LAST, user_id ASC NULLS LAST, event_type ASC NULLS LAST,
                page_path ASC NULLS LAST, device ASC NULLS LAST, duration_seconds ASC NULLS LAST
        ) AS from_earliest,
        row_number() OVER (
            PARTITION BY event_id
            ORDER BY timezone('UTC', CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) DESC NULLS LAST,
                coalesce(user_id, 'ANONYMOUS') ASC, event_type ASC NULLS LAST,
                lower(regexp_replace(regexp_replace(page_path, 'İ', 'i̇', 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) ASC NULLS LAST,
                device ASC NULLS LAST, duration_seconds ASC NULLS LAST,
                -- versions that are equal once cleaned
                user_id ASC NULLS FIRST, "timestamp" ASC NULLS FIRST, page_path ASC NULLS FIRST
        ) AS from_latest
    FROM versions
)
SELECT event_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS "rows", count(DISTINCT user_id) AS users,
    NOT bool_or(from_earliest = 1 AND from_latest = 1) AS winners_differ
FROM ranked GROUP BY event_id HAVING count(*) >= 2
