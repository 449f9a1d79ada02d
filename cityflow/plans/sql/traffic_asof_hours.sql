SELECT e.site_id, obs_ts, hour_ts AS traffic_hour_ts,
       (epoch_us(obs_ts) - epoch_us(hour_ts)) // 3600000000 AS age_hours,
       traffic_real_score, avg_speed, routes_observed
FROM env_hours AS e
ASOF LEFT JOIN {traffic_hourly_score} AS t ON e.site_id = t.site_id AND obs_ts >= hour_ts
