SELECT site_id, obs_ts, p.pressure_score, pollution_score, traffic_score, traffic_source,
       @label(p.pressure_score) AS risk_label, nitrogen_dioxide, pm2_5, temperature_2m, traffic_last_ts,
       obs_ts::DATE <> traffic_last_ts::DATE AS dates_differ
FROM {latest_pressure} AS p
LEFT JOIN (SELECT site_id, max(obs_ts) AS traffic_last_ts FROM {traffic_clean} GROUP BY site_id) USING (site_id)
