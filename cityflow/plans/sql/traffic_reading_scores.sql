WITH filled AS (
    SELECT * REPLACE (
        lower(@stripped(status)) AS status,
        coalesce(travel_time, median(travel_time) OVER (PARTITION BY site_id)) AS travel_time
    )
    FROM (SELECT DISTINCT * FROM {finite_readings} WHERE obs_ts IS NOT NULL)
), parts AS (
    SELECT reading_id, site_id, @status_pressure(status) AS status_pressure, @speed_pressure() AS speed_pressure,
           @scaled(travel_time) AS time_pressure
    FROM filled
    WINDOW scope AS (PARTITION BY site_id)
)
SELECT *, 0.5 * status_pressure + 35 * speed_pressure + 15 * time_pressure AS score FROM parts
