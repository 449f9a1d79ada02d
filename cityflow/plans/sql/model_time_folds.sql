SELECT site_id, obs_ts, (ntile(5) OVER (ORDER BY obs_ts, site_id))::INT AS fold FROM {usable_hours}
