SELECT site_id, obs_ts, route, avg_speed, max_speed, travel_time, reliability, status, road_class, latitude, longitude,
       response_id
FROM {traffic_response_records} AS r
JOIN (SELECT DISTINCT response_id, fetched_at FROM traffic_responses) USING (response_id)
WHERE NOT EXISTS (
    FROM traffic_readings AS s
    WHERE s.site_id = r.site_id AND s.obs_ts IS NOT DISTINCT FROM r.obs_ts AND s.route IS NOT DISTINCT FROM r.route
)
QUALIFY row_number() OVER (PARTITION BY site_id, obs_ts, route ORDER BY fetched_at, response_id, position) = 1
