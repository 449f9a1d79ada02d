SELECT run_id, site_id, position, obs_ts, @number(a) AS temperature_2m, @number(b) AS precipitation,
       @number(c) AS wind_speed_10m
FROM (
    SELECT run_id, site_id, (generate_subscripts(instants, 1) - 1)::INT AS position, unnest(instants) AS obs_ts,
           unnest(measures['temperature_2m']) AS a, unnest(measures['precipitation']) AS b,
           unnest(measures['wind_speed_10m']) AS c
    FROM {feed_arrays}
    WHERE feed = 'weather' AND verdict = 'ok'
)
WHERE obs_ts IS NOT NULL
