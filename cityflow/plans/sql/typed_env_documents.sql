SELECT doc_id, site_id, @instant(time_text) AS obs_ts,
       @number(temperature_2m) AS temperature_2m, @number(precipitation) AS precipitation,
       @number(wind_speed_10m) AS wind_speed_10m, @number(pm10) AS pm10, @number(pm2_5) AS pm2_5,
       @number(carbon_monoxide) AS carbon_monoxide, @number(nitrogen_dioxide) AS nitrogen_dioxide,
       @number(ozone) AS ozone, @number(sulphur_dioxide) AS sulphur_dioxide
FROM env_documents
WHERE obs_ts IS NOT NULL
