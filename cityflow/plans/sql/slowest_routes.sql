SELECT site_id, route,
       (row_number() OVER (PARTITION BY site_id ORDER BY round(avg(avg_speed), 9), route))::INT AS route_rank,
       avg(avg_speed) AS mean_speed, avg(max_speed) AS mean_limit, count(*) AS readings
FROM {traffic_clean}
WHERE route IS NOT NULL
GROUP BY site_id, route
QUALIFY route_rank <= 15
