WITH pairs AS (
    SELECT p.site_id, pollutant, concentration AS y, traffic_real_score + 0 * concentration AS x
    FROM {pollutants_long} AS p
    JOIN {traffic_hourly_score} AS t ON t.site_id = p.site_id AND hour_ts = date_trunc('hour', obs_ts)
)
SELECT site_id, pollutant, count(y) AS n_pairs,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_slope(y, x) END AS slope,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN max(x) - min(x) >= 1e-9 AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM pairs
GROUP BY site_id, pollutant
