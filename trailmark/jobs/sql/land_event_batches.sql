SELECT dt, count(*) AS row_count FROM raw_events GROUP BY dt
