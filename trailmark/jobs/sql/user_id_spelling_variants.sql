SELECT lower(trim(user_id, ' ')) AS normalized_user_id, count(DISTINCT user_id) AS spellings, count(*) AS "rows"
FROM raw_events WHERE user_id IS NOT NULL GROUP BY lower(trim(user_id, ' ')) HAVING count(DISTINCT user_id) >= 2
