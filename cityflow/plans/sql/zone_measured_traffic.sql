WITH scored AS (
    SELECT *, 0.5 * @status_pressure(status) + 35 * @speed_pressure() + 15 * @scaled(travel_time) AS score
    FROM {traffic_clean}
    WINDOW scope AS (PARTITION BY site_id)
), near AS (
    SELECT r.*, zone_id, zone_name,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(z.latitude - r.latitude) / 2) ** 2
               + cos(radians(r.latitude)) * cos(radians(z.latitude)) * sin(radians(z.longitude - r.longitude) / 2) ** 2
           ))) AS metres
    FROM (FROM scored WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS r
    JOIN (FROM zones WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS z USING (site_id)
    QUALIFY metres <= min(metres) OVER (PARTITION BY reading_id) + 0.001
)
SELECT zone_id, site_id, zone_name, hour_ts, count(*) AS readings, avg(score) AS traffic_real_score,
       avg(avg_speed) AS avg_speed, count(DISTINCT route) AS routes_observed
FROM (FROM near QUALIFY zone_id = min(zone_id) OVER (PARTITION BY reading_id))
GROUP BY zone_id, site_id, zone_name, hour_ts
