SELECT event_id, count(*) AS row_count, count(DISTINCT object_key) AS object_count
FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
