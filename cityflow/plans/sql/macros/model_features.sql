SELECT *, 3.6 * wind_speed_10m AS wind_kmh, coalesce(pm2_5 > 25, false) AS high_pm2_5,
       coalesce(pm10 > 50, false) AS high_pm10, hour(obs_ts)::INT AS hour_of_day,
       (isodow(obs_ts) - 1)::INT AS day_of_week, month(obs_ts)::INT AS month_of_year,
       (isodow(obs_ts) >= 6)::INT AS is_weekend, coalesce(precipitation > 0, false)::INT AS rain_flag
FROM $1
