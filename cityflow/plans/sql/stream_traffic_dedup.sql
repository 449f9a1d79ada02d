SELECT * FROM {finite_readings}
QUALIFY row_number() OVER (PARTITION BY site_id, obs_ts, route ORDER BY ingested_at, reading_id) = 1
