WITH env AS (
    SELECT site_id, count(*) AS n, min(obs_ts) AS env_first_ts, max(obs_ts) AS env_last_ts FROM env_hours GROUP BY 1
), traffic AS (
    SELECT site_id, count(*) AS n, min(obs_ts) AS traffic_first_ts, max(obs_ts) AS traffic_last_ts
    FROM {traffic_clean} GROUP BY 1
)
SELECT site_id, site_name, coalesce(env.n, 0) AS env_rows, env_first_ts, env_last_ts,
       coalesce(traffic.n, 0) AS traffic_rows, traffic_first_ts, traffic_last_ts,
       (traffic_last_ts::DATE - env_last_ts::DATE)::INT AS gap_days,
       CASE WHEN env.n IS NULL AND traffic.n IS NULL THEN 'no_data' WHEN env.n IS NULL THEN 'no_env'
            WHEN traffic.n IS NULL THEN 'no_traffic' WHEN gap_days = 0 THEN 'aligned' ELSE 'apart' END AS state
FROM sites LEFT JOIN env USING (site_id) LEFT JOIN traffic USING (site_id)
