SELECT reading_id, site_id,
       (row_number() OVER (PARTITION BY site_id ORDER BY obs_ts DESC, reading_id DESC))::INT AS recency,
       obs_ts, route, avg_speed, max_speed, travel_time, status
FROM {traffic_clean}
QUALIFY recency <= 30
