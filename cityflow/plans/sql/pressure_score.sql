WITH matched AS (
    SELECT p.*, x.traffic_proxy_score, t.hour_ts, count(t.hour_ts) OVER (PARTITION BY p.site_id) AS site_matches
    FROM {pollution_score} AS p
    JOIN {traffic_proxy_score} AS x USING (site_id, obs_ts)
    LEFT JOIN {traffic_hourly_score} AS t ON t.site_id = p.site_id AND t.hour_ts = date_trunc('hour', p.obs_ts)
), latest AS (
    SELECT site_id, max(hour_ts) AS latest_hour FROM {traffic_hourly_score} GROUP BY site_id
), chosen AS (
    SELECT m.site_id, obs_ts, pollution_score, traffic_proxy_score,
           coalesce(traffic_real_score, traffic_proxy_score) AS traffic_score,
           CASE WHEN m.hour_ts IS NOT NULL THEN 'real' WHEN t.hour_ts IS NOT NULL THEN 'recent' ELSE 'proxy' END
               AS traffic_source,
           avg_speed, routes_observed
    FROM matched AS m
    LEFT JOIN latest USING (site_id)
    LEFT JOIN {traffic_hourly_score} AS t
        ON t.site_id = m.site_id AND t.hour_ts = CASE WHEN site_matches = 0 THEN latest_hour ELSE m.hour_ts END
), totals AS (
    SELECT *, CASE WHEN pollution_score IS NOT NULL
                   THEN least(greatest(0.62 * pollution_score + 0.38 * traffic_score, 0), 100) END AS pressure_score
    FROM chosen
)
SELECT *, CASE WHEN pressure_score <= 35 THEN 'normal' WHEN pressure_score <= 65 THEN 'watch'
               WHEN pressure_score > 65 THEN 'critical' END AS risk_level
FROM totals
