SELECT site_id, obs_ts::DATE AS obs_date, count(*) AS n_hours, count(*) FILTER (risk_level = 'normal') AS normal_hours,
       count(*) FILTER (risk_level = 'watch') AS watch_hours,
       count(*) FILTER (risk_level = 'critical') AS critical_hours,
       count(*) FILTER (risk_level IS NULL) AS unscored_hours,
       count(*) FILTER (traffic_source = 'real') AS real_traffic_hours,
       avg(p.pressure_score) AS mean_score, max(p.pressure_score) AS max_score
FROM {pressure_score} AS p
GROUP BY site_id, obs_date
