SELECT site_id, obs_ts, nitrogen_dioxide,
       avg(nitrogen_dioxide) OVER (PARTITION BY site_id ORDER BY obs_ts ROWS 2 PRECEDING) AS no2_smoothed
FROM {finite_hours}
