SELECT site_id, obs_ts, pollutant, concentration
FROM {finite_hours} UNPIVOT INCLUDE NULLS (
    concentration FOR pollutant IN (nitrogen_dioxide, pm10, pm2_5, carbon_monoxide, ozone, sulphur_dioxide)
)
