SELECT site_id, obs_ts, variable, value
FROM $1 UNPIVOT INCLUDE NULLS (value FOR variable IN (
    temperature_2m, precipitation, wind_speed_10m, wind_kmh, rain_flag, carbon_monoxide, ozone, hour_of_day,
    day_of_week, is_weekend, month_of_year, nitrogen_dioxide
))
