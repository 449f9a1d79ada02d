SELECT * FROM {pressure_score} JOIN {usable_hours} USING (site_id, obs_ts)
QUALIFY obs_ts = max(obs_ts) OVER (PARTITION BY site_id)
