SELECT site_id, hour_ts, avg(score) AS traffic_real_score, avg(avg_speed) AS avg_speed,
       count(*) AS readings, count(DISTINCT route) AS routes_observed
FROM (
    SELECT *, 0.5 * @status_pressure(status) + 35 * @speed_pressure() + 15 * @scaled(travel_time) AS score
    FROM $1
    WINDOW scope AS (PARTITION BY site_id)
)
GROUP BY site_id, hour_ts
