SELECT site_id, obs_ts,
       38 * @scaled(nitrogen_dioxide) + 24 * @scaled(pm10) + 24 * @scaled(pm2_5) + 14 * @scaled(carbon_monoxide)
           AS pollution_score
FROM {usable_hours}
WINDOW scope AS (PARTITION BY site_id)
