SELECT CAST(timezone('UTC', received_at) AS DATE) AS request_date, method, status,
    count(*) AS requests, CAST(sum(content_length) AS BIGINT) AS bytes, count(object_key) AS stored_objects
FROM gateway_requests GROUP BY 1, method, status
