WITH counts AS (
    SELECT site_id, count(*) AS checked_rows,
           count(*) FILTER (route IS NULL) AS route_present,
           count(*) FILTER (@stripped(route) = '') AS route_not_blank,
           count(*) FILTER (avg_speed < 0 OR avg_speed > 130) AS speed_range,
           count(*) FILTER (max_speed <= 0) AS limit_positive,
           count(*) FILTER (travel_time < 0) AS travel_time_range,
           count(*) FILTER (reliability < 0 OR reliability > 100) AS reliability_range,
           count(*) FILTER (NOT @valid_status(status)) AS status_valid,
           count(*) FILTER (NOT @valid_class(road_class)) AS road_class_valid
    FROM {traffic_clean}
    GROUP BY site_id
)
SELECT site_id, rule, checked_rows, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (site_id, checked_rows)) INTO NAME rule VALUE violations)
