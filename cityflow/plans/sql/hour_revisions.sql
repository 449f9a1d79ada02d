-- Every value that an hour was ever given, the stored one first, with the value that it replaces.
WITH versions AS (
    SELECT hours.*, weather.fetched_at, weather.lacking || air.lacking AS lacking
    FROM {run_hours} AS hours
    JOIN {feed_arrays} AS weather ON weather.run_id = hours.run_id AND weather.feed = 'weather'
    JOIN {feed_arrays} AS air ON air.run_id = hours.run_id AND air.feed = 'air'
    UNION ALL BY NAME
    SELECT *, []::VARCHAR[] AS lacking FROM {finite_hours}
)
SELECT site_id, obs_ts, run_id, fetched_at, measure, value,
       lag(value) OVER history AS replaced, row_number() OVER history AS revision
FROM versions UNPIVOT INCLUDE NULLS (value FOR measure IN (
    temperature_2m, precipitation, wind_speed_10m, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, ozone,
    sulphur_dioxide
))
WHERE NOT list_contains(lacking, measure)
WINDOW history AS (PARTITION BY site_id, obs_ts, measure ORDER BY fetched_at NULLS FIRST, run_id)
