SELECT doc_id, site_id, d.obs_ts,
       CASE WHEN low.obs_ts IS NOT NULL THEN
           38 * @within_bounds(nitrogen_dioxide) + 24 * @within_bounds(pm10) + 24 * @within_bounds(pm2_5)
           + 14 * @within_bounds(carbon_monoxide)
       END AS pollution_score,
       coalesce(d.nitrogen_dioxide > 40, false) AS high_no2, coalesce(d.pm10 > 50, false) AS high_pm10,
       coalesce(d.pm2_5 > 25, false) AS high_pm2_5
FROM {typed_env_documents} AS d
LEFT JOIN (SELECT min(COLUMNS(*)) FROM {usable_hours} GROUP BY site_id) AS low USING (site_id)
LEFT JOIN (SELECT max(COLUMNS(*)) FROM {usable_hours} GROUP BY site_id) AS high USING (site_id)
