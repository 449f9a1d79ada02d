WITH staged AS (
    SELECT site_id, 'raw' AS stage, reading_id, obs_ts, route, avg_speed, lower(@stripped(status)) AS status
    FROM sites LEFT JOIN {finite_readings} USING (site_id)
    UNION ALL
    SELECT site_id, 'clean', reading_id, obs_ts, route, avg_speed, status
    FROM sites LEFT JOIN {traffic_clean} USING (site_id)
)
SELECT site_id, stage, count(reading_id) AS total_rows, total_rows - count(route) AS null_route,
       total_rows - count(avg_speed) AS null_speed, total_rows - count(obs_ts) AS null_time,
       count(*) FILTER (avg_speed < 0 OR avg_speed > 130) AS speed_out_of_range,
       coalesce(list(DISTINCT status ORDER BY status) FILTER (NOT @valid_status(status)), []) AS invalid_statuses,
       total_rows - count(DISTINCT reading_id) AS duplicates,
       CASE WHEN total_rows = 0 THEN 'no_rows' WHEN null_speed > 0 THEN 'null_speed'
            WHEN speed_out_of_range > 0 THEN 'speed_out_of_range'
            WHEN len(invalid_statuses) > 0 THEN 'invalid_status' ELSE 'pass' END AS verdict
FROM staged
GROUP BY site_id, stage
