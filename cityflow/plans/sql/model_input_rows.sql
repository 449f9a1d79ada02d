SELECT site_id, obs_ts, temperature_2m, precipitation, wind_speed_10m, wind_kmh, rain_flag, carbon_monoxide, ozone,
       hour_of_day, day_of_week, is_weekend, month_of_year, nitrogen_dioxide
FROM @model_features({usable_hours})
