SELECT * REPLACE (coalesce(reliability, 0) AS reliability, lower(@stripped(status)) AS status),
       date_trunc('hour', obs_ts) AS hour_ts
FROM {traffic_document_parse}
WHERE obs_ts IS NOT NULL AND travel_time IS NOT NULL AND avg_speed <= 130
