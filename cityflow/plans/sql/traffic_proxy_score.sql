SELECT site_id, obs_ts, @rush(obs_ts)::INT AS rush_flag, (precipitation > 0)::INT AS rain_flag,
       45 * rush_flag + 22 * rain_flag + 25 * @scaled(carbon_monoxide) + 8 * (1 - @scaled(wind_speed_10m))
           AS traffic_proxy_score
FROM {usable_hours}
WINDOW scope AS (PARTITION BY site_id)
