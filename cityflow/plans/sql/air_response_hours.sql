SELECT run_id, site_id, position, obs_ts, @number(a) AS pm10, @number(b) AS pm2_5, @number(c) AS carbon_monoxide,
       @number(d) AS nitrogen_dioxide, @number(e) AS ozone, @number(f) AS sulphur_dioxide
FROM (
    SELECT run_id, site_id, (generate_subscripts(instants, 1) - 1)::INT AS position, unnest(instants) AS obs_ts,
           unnest(measures['pm10']) AS a, unnest(measures['pm2_5']) AS b, unnest(measures['carbon_monoxide']) AS c,
           unnest(measures['nitrogen_dioxide']) AS d, unnest(measures['ozone']) AS e,
           unnest(measures['sulphur_dioxide']) AS f
    FROM {feed_arrays}
    WHERE feed = 'air' AND verdict = 'ok'
)
WHERE obs_ts IS NOT NULL
