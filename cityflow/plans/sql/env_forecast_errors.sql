WITH given AS (
    SELECT * FROM {hour_revisions} WHERE run_id IS NOT NULL AND value IS NOT NULL
), observed AS (
    SELECT site_id, obs_ts, measure, value AS truth FROM given
    WHERE fetched_at >= obs_ts
    QUALIFY revision = max(revision) OVER (PARTITION BY site_id, obs_ts, measure)
)
SELECT measure, ((epoch_us(obs_ts) - epoch_us(fetched_at)) // 86400000000)::INT AS lead_days,
       count(*) AS n_forecasts, avg(value - truth) AS bias, avg(abs(value - truth)) AS mae
FROM given JOIN observed USING (site_id, obs_ts, measure)
WHERE fetched_at < obs_ts
GROUP BY measure, lead_days
