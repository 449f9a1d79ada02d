WITH selected AS (SELECT * FROM {traffic_clean} WHERE status IN ('heavy', 'congested'))
SELECT site_id, hour_ts, traffic_real_score, avg_speed, routes_observed,
       (sum(readings) OVER (PARTITION BY site_id))::BIGINT AS selected_readings
FROM @hourly_traffic(selected)
QUALIFY hour_ts = max(hour_ts) OVER (PARTITION BY site_id)
