WITH sound AS (
    SELECT run_id, site_id, any_value(fetched_at) FILTER (feed = 'weather') AS fetched_at
    FROM {feed_arrays}
    WHERE verdict = 'ok' AND list_count(instants) = len(instants)
    GROUP BY run_id, site_id
    HAVING count(*) = 2
), latest AS (
    SELECT run_id, site_id FROM sound
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY fetched_at DESC, run_id DESC) = 1
)
SELECT * FROM {finite_hours} ANTI JOIN latest USING (site_id)
UNION ALL BY NAME
SELECT * EXCLUDE (position)
FROM latest
JOIN {weather_response_hours} USING (run_id, site_id)
JOIN {air_response_hours} USING (run_id, site_id, obs_ts)
