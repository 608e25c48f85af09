SELECT dt, object_key, count(*) AS row_count FROM raw_events GROUP BY dt, object_key
