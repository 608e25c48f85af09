SELECT device, count(*) AS row_count FROM raw_events
WHERE device IS NOT NULL AND device NOT IN ('desktop', 'mobile', 'tablet') GROUP BY device
