SELECT site_id, obs_ts,
       @finite(temperature_2m) AS temperature_2m, @finite(precipitation) AS precipitation,
       @finite(wind_speed_10m) AS wind_speed_10m, @finite(pm10) AS pm10, @finite(pm2_5) AS pm2_5,
       @finite(carbon_monoxide) AS carbon_monoxide, @finite(nitrogen_dioxide) AS nitrogen_dioxide,
       @finite(ozone) AS ozone, @finite(sulphur_dioxide) AS sulphur_dioxide
FROM env_hours
