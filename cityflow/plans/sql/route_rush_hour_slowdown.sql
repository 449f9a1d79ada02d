SELECT site_id, route, count(*) FILTER (@rush(obs_ts)) AS rush_readings,
       count(*) FILTER (NOT @rush(obs_ts)) AS other_readings, avg(avg_speed) FILTER (@rush(obs_ts)) AS rush_speed,
       avg(avg_speed) FILTER (NOT @rush(obs_ts)) AS other_speed,
       CASE WHEN other_speed > 0 THEN rush_speed / other_speed END AS speed_ratio
FROM {traffic_clean}
WHERE route IS NOT NULL
GROUP BY site_id, route
