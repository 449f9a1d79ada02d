WITH medians AS (
    SELECT site_id, median(COLUMNS(* EXCLUDE (site_id, obs_ts))) FROM {model_input_rows} GROUP BY site_id
)
SELECT request_id, site_id,
       coalesce(@finite(r.temperature_2m), m.temperature_2m, 15) AS temperature_2m,
       coalesce(@finite(r.precipitation), m.precipitation, 0) AS precipitation,
       coalesce(@finite(r.wind_speed_10m), m.wind_speed_10m, 5) AS wind_speed_10m,
       coalesce(@finite(r.wind_kmh), m.wind_kmh, 18) AS wind_kmh,
       coalesce(r.rain_flag, (coalesce(@finite(r.precipitation), m.precipitation, 0) > 0)::INT) AS rain_flag,
       coalesce(@finite(r.carbon_monoxide), m.carbon_monoxide, 140) AS carbon_monoxide,
       coalesce(@finite(r.ozone), m.ozone, 65) AS ozone,
       coalesce(r.hour_of_day, floor(m.hour_of_day)::INT, 8) AS hour_of_day,
       coalesce(r.day_of_week, 0) AS day_of_week, (coalesce(r.day_of_week, 0) >= 5)::INT AS is_weekend,
       coalesce(r.month_of_year, floor(m.month_of_year)::INT, 5) AS month_of_year
FROM scenario_requests AS r LEFT JOIN medians AS m USING (site_id)
