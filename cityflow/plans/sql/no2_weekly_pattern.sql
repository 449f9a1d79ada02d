SELECT day_of_week, hour_of_day, count(*) AS n_hours, count(DISTINCT site_id) AS n_sites,
       avg(nitrogen_dioxide) AS mean_no2, avg(excess) AS mean_excess,
       count(*) FILTER (nitrogen_dioxide > 40) AS hours_above_40
FROM (
    SELECT *, nitrogen_dioxide - avg(nitrogen_dioxide) OVER (PARTITION BY site_id) AS excess
    FROM {env_hour_features}
    WHERE nitrogen_dioxide IS NOT NULL
)
GROUP BY day_of_week, hour_of_day
