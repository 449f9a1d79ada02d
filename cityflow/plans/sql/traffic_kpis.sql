SELECT site_id, count(*) AS readings, count(DISTINCT route) AS routes_observed, avg(avg_speed) AS mean_speed,
       count(*) FILTER (avg_speed < 0.45 * max_speed) AS slow_readings,
       count(*) FILTER (status = 'congested') AS congested_readings, min(obs_ts) AS first_ts, max(obs_ts) AS last_ts
FROM {traffic_clean}
GROUP BY site_id
