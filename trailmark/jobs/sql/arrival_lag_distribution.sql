SELECT CAST(CAST(dt AS DATE) - CAST(timezone('UTC', CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) AS DATE) AS INTEGER) AS lag_days,
    count(*) AS "rows", count(DISTINCT object_key) AS objects
FROM raw_events WHERE "timestamp" IS NOT NULL GROUP BY 1
