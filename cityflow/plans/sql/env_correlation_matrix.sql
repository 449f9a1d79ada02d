WITH long AS (
    SELECT site_id, obs_ts, variable, value
    FROM {env_hour_features} UNPIVOT INCLUDE NULLS (value FOR variable IN (
        temperature_2m, precipitation, wind_kmh, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, ozone
    ))
), pairs AS (
    SELECT site_id, a.variable AS variable_x, b.variable AS variable_y,
           a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM long AS a JOIN long AS b USING (site_id, obs_ts)
)
SELECT site_id, variable_x, variable_y, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY site_id, variable_x, variable_y
