SELECT site_id, date_trunc('hour', ingested_at) AS arrival_hour, count(*) AS total_rows,
       total_rows - count(route) AS null_route, total_rows - count(avg_speed) AS null_speed,
       total_rows - count(obs_ts) AS null_time,
       count(*) FILTER (avg_speed < 0 OR avg_speed > 130) AS speed_out_of_range,
       count(*) FILTER (NOT @valid_status(judged)) AS invalid_status,
       count(*) FILTER (ingested_at > obs_ts + INTERVAL 2 HOUR) AS late_rows,
       CASE WHEN null_speed > 0 THEN 'null_speed' WHEN speed_out_of_range > 0 THEN 'speed_out_of_range'
            WHEN invalid_status > 0 THEN 'invalid_status' ELSE 'pass' END AS verdict
FROM (SELECT *, lower(@stripped(status)) AS judged FROM {finite_readings})
GROUP BY site_id, arrival_hour
