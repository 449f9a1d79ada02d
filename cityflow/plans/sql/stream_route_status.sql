SELECT site_id, route, reading_id, obs_ts, avg_speed, max_speed, status, latitude, longitude
FROM {traffic_clean}
WHERE route IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, route ORDER BY obs_ts DESC, reading_id DESC) = 1
