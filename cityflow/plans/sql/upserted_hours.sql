PIVOT (
    SELECT site_id, obs_ts, measure, value FROM {hour_revisions}
    QUALIFY revision = max(revision) OVER (PARTITION BY site_id, obs_ts, measure)
)
ON measure IN (
    'temperature_2m', 'precipitation', 'wind_speed_10m', 'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide',
    'ozone', 'sulphur_dioxide'
)
USING first(value)
