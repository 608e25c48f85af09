SELECT 'event_id' AS column_name, count_if(coalesce(event_id IS NULL, false)) AS null_rows FROM raw_events
UNION ALL SELECT 'user_id', count_if(coalesce(user_id IS NULL, false)) FROM raw_events
UNION ALL SELECT 'timestamp', count_if(coalesce("timestamp" IS NULL, false)) FROM raw_events
UNION ALL SELECT 'event_type', count_if(coalesce(event_type IS NULL, false)) FROM raw_events
UNION ALL SELECT 'page_path', count_if(coalesce(page_path IS NULL, false)) FROM raw_events
UNION ALL SELECT 'device', count_if(coalesce(device IS NULL, false)) FROM raw_events
UNION ALL SELECT 'duration_seconds', count_if(coalesce(duration_seconds IS NULL, false)) FROM raw_events
