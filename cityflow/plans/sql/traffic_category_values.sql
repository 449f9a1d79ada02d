SELECT 'status' AS field, status AS value, count(*) AS readings, count(DISTINCT site_id) AS n_sites,
       @valid_status(status) AS is_valid
FROM {traffic_clean} WHERE status IS NOT NULL GROUP BY status
UNION ALL
SELECT 'road_class', road_class, count(*), count(DISTINCT site_id), @valid_class(road_class)
FROM {traffic_clean} WHERE road_class IS NOT NULL GROUP BY road_class
