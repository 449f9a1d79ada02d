WITH latest AS (
    SELECT response_id FROM traffic_responses SEMI JOIN {traffic_response_records} USING (response_id)
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY fetched_at DESC, response_id DESC) = 1
), kept AS (
    SELECT * REPLACE (coalesce(reliability, 0) AS reliability)
    FROM {traffic_response_records} JOIN latest USING (response_id)
    WHERE obs_ts IS NOT NULL AND travel_time IS NOT NULL AND avg_speed <= 130
)
SELECT site_id, response_id, position, obs_ts, route, avg_speed, max_speed, travel_time, reliability,
       lower(@stripped(status)) AS status, road_class, latitude, longitude, geo_shape,
       date_trunc('hour', obs_ts) AS hour_ts
FROM kept
QUALIFY position = min(position) OVER (
    PARTITION BY response_id, obs_ts, route, avg_speed, max_speed, travel_time, reliability, kept.status, road_class,
                 latitude, longitude, geo_shape
)
