WITH weather AS (
    SELECT * EXCLUDE (position) FROM {weather_response_hours}
    QUALIFY position = max(position) OVER (PARTITION BY run_id, obs_ts)
), air AS (
    SELECT * EXCLUDE (position) FROM {air_response_hours}
    QUALIFY position = max(position) OVER (PARTITION BY run_id, obs_ts)
)
SELECT * FROM weather JOIN air USING (run_id, site_id, obs_ts)
