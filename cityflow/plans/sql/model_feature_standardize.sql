SELECT site_id, obs_ts, @standardized(temperature_2m) AS temperature_2m, @standardized(precipitation) AS precipitation,
       @standardized(wind_speed_10m) AS wind_speed_10m, @standardized(wind_kmh) AS wind_kmh,
       @standardized(rain_flag) AS rain_flag, @standardized(carbon_monoxide) AS carbon_monoxide,
       @standardized(ozone) AS ozone, @standardized(hour_of_day) AS hour_of_day,
       @standardized(day_of_week) AS day_of_week, @standardized(is_weekend) AS is_weekend,
       @standardized(month_of_year) AS month_of_year, nitrogen_dioxide
FROM {model_input_rows}
