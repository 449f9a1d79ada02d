SELECT h.*, pollution_score, traffic_score, traffic_source, p.pressure_score, risk_level
FROM {finite_hours} AS h JOIN {pressure_score} AS p USING (site_id, obs_ts)
WHERE obs_ts::DATE BETWEEN DATE '2025-03-24' AND DATE '2025-04-06'
