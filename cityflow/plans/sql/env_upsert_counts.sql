WITH effects AS (
    SELECT run_id, site_id, fetched_at,
           row_number() OVER (PARTITION BY site_id, obs_ts ORDER BY fetched_at, run_id) = 1
               AND NOT EXISTS (FROM env_hours AS e WHERE e.site_id = h.site_id AND e.obs_ts = h.obs_ts) AS is_new,
           EXISTS (
               FROM {hour_revisions} AS r
               WHERE r.run_id = h.run_id AND r.obs_ts = h.obs_ts AND r.value IS DISTINCT FROM r.replaced
           ) AS differs
    FROM {run_hours} AS h
    JOIN (SELECT DISTINCT run_id, fetched_at FROM weather_responses) USING (run_id)
), runs AS (
    SELECT run_id, site_id, fetched_at, count(*) FILTER (is_new) AS inserted,
           count(*) FILTER (NOT is_new AND differs) AS updated,
           count(*) FILTER (NOT is_new AND NOT differs) AS unchanged
    FROM effects
    GROUP BY ALL
)
SELECT run_id, site_id, inserted, updated, unchanged,
       ((SELECT count(*) FROM env_hours AS e WHERE e.site_id = runs.site_id)
        + sum(inserted) OVER (PARTITION BY site_id ORDER BY fetched_at, run_id))::BIGINT AS total_rows
FROM runs
