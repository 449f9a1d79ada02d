SELECT site_id, previous + INTERVAL 1 HOUR AS first_missing_ts, hour_ts - INTERVAL 1 HOUR AS last_missing_ts,
       date_diff('hour', previous, hour_ts) - 1 AS missing_hours
FROM (
    SELECT *, lag(hour_ts) OVER (PARTITION BY site_id ORDER BY hour_ts) AS previous
    FROM (SELECT site_id, date_trunc('hour', obs_ts) AS hour_ts FROM env_hours)
)
WHERE missing_hours > 0
