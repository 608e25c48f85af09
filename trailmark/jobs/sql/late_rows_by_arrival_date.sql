WITH lagged AS (
    SELECT dt, CAST(dt AS DATE) - CAST(timezone('UTC', CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) AS DATE) AS lag FROM raw_events
)
SELECT dt, count(*) AS "rows", count_if(coalesce(lag > 0, false)) AS late_rows, CAST(max(CASE WHEN lag > 0 THEN lag END) AS INTEGER) AS max_lag_days,
    round(CAST(count_if(coalesce(lag > 0, false)) AS DOUBLE) / nullif(count(*), 0) * 100 * 100) / 100 AS late_pct
FROM lagged GROUP BY dt
