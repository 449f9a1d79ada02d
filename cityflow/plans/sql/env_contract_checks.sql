WITH checks AS (
    SELECT *, CASE rule WHEN 'temperature_2m' THEN value <= -10 OR value >= 50 ELSE value < 0 END AS broken
    FROM {finite_hours} UNPIVOT INCLUDE NULLS (
        value FOR rule IN (temperature_2m, precipitation, wind_speed_10m, pm2_5, pm10, nitrogen_dioxide, ozone)
    )
)
SELECT site_id, rule, count(value) AS checked_rows, count(*) FILTER (broken) AS violations,
       min(obs_ts) FILTER (broken) AS first_violation_ts, violations = 0 AS passed
FROM checks
GROUP BY site_id, rule
