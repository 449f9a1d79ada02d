SELECT *, hour(obs_ts)::INT AS hour_of_day, dayname(obs_ts) AS day_name, isodow(obs_ts) >= 6 AS is_weekend,
       3.6 * wind_speed_10m AS wind_kmh, coalesce(pm2_5 > 25, false) AS high_pm2_5,
       coalesce(pm10 > 50, false) AS high_pm10
FROM $1
