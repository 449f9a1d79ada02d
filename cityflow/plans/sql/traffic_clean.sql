SELECT DISTINCT reading_id, site_id, obs_ts, route, avg_speed, max_speed, travel_time,
       coalesce(reliability, 0) AS reliability, lower(@stripped(status)) AS status, road_class, latitude, longitude,
       date_trunc('hour', obs_ts) AS hour_ts
FROM {finite_readings}
WHERE obs_ts IS NOT NULL AND travel_time IS NOT NULL AND avg_speed <= 130
