SELECT * REPLACE (
    @finite(avg_speed) AS avg_speed, @finite(max_speed) AS max_speed, @finite(travel_time) AS travel_time,
    @finite(reliability) AS reliability, @finite(latitude) AS latitude, @finite(longitude) AS longitude
)
FROM traffic_readings
