WITH ranked AS (
    SELECT dt, event_id, user_id, "timestamp", event_type, page_path, device, duration_seconds,
        row_number() OVER (
            PARTITION BY dt, event_id
            ORDER BY "timestamp" ASC NULLS LAST, user_id ASC NULLS LAST, event_type ASC NULLS LAST,
                page_path ASC NULLS LAST, device ASC NULLS LAST, duration_seconds ASC NULLS LAST
        ) AS rn
    FROM raw_events
),
staging AS (
    SELECT dt, event_id, coalesce(user_id, 'ANONYMOUS') AS user_id,
        timezone('UTC', CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) AS event_timestamp, device AS device_type
    FROM ranked WHERE rn = 1
),
totals AS (
    SELECT dt,
        count_if(coalesce(event_id IS NULL, false)) AS null_event_id,
        count_if(coalesce(user_id IS NULL, false)) AS null_user_id,
        count_if(coalesce(event_timestamp IS NULL, false)) AS null_event_timestamp,
        count(DISTINCT CASE WHEN device_type NOT IN ('desktop', 'mobile', 'tablet') THEN device_type END) AS bad_devices
    FROM staging GROUP BY dt
),
repeated AS (
    SELECT dt, count(*) AS repeated_ids FROM (
        SELECT dt, event_id FROM staging WHERE event_id IS NOT NULL GROUP BY dt, event_id HAVING count(*) > 1
    ) GROUP BY dt
),
wide AS (
    SELECT t.*, coalesce(r.repeated_ids, 0) AS repeated_ids FROM totals t LEFT JOIN repeated r USING (dt)
)
SELECT dt, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
    SELECT dt, 'unique' AS check_name, 'event_id' AS column_name, repeated_ids AS failures FROM wide
    UNION ALL SELECT dt, 'not_null', 'event_id', null_event_id FROM wide
    UNION ALL SELECT dt, 'not_null', 'user_id', null_user_id FROM wide
    UNION ALL SELECT dt, 'not_null', 'event_timestamp', null_event_timestamp FROM wide
    UNION ALL SELECT dt, 'accepted_values', 'device_type', bad_devices FROM wide
)
