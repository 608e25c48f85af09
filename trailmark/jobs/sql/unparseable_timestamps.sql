SELECT event_id, user_id, "timestamp", event_type, page_path, device, duration_seconds, object_key
FROM raw_events
WHERE "timestamp" IS NOT NULL AND NOT (
    regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
    AND TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) IS NOT NULL
)
