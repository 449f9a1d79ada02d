SELECT site_id, obs_ts, @scaled(nitrogen_dioxide) AS no2_scaled, @scaled(pm10) AS pm10_scaled,
       @scaled(pm2_5) AS pm2_5_scaled, @scaled(carbon_monoxide) AS co_scaled, @scaled(wind_speed_10m) AS wind_scaled
FROM {finite_hours}
WINDOW scope AS ()
