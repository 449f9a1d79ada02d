WITH critical AS (
    SELECT site_id, obs_ts, p.pressure_score AS score, nitrogen_dioxide,
           coalesce(obs_ts > lag(obs_ts) OVER (PARTITION BY site_id ORDER BY obs_ts) + INTERVAL 1 HOUR, true) AS starts
    FROM {pressure_score} AS p JOIN {usable_hours} USING (site_id, obs_ts)
    WHERE risk_level = 'critical'
)
SELECT site_id, min(obs_ts) AS start_ts, max(obs_ts) AS end_ts, count(*) AS n_hours, max(score) AS peak_score,
       max(nitrogen_dioxide) AS peak_no2
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY site_id ORDER BY obs_ts) AS episode FROM critical)
GROUP BY site_id, episode
