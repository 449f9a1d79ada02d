WITH located AS (SELECT * FROM {traffic_clean} WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT site_id, 'traffic' AS layer, reading_id, NULL::BIGINT AS zone_id, route AS label, latitude, longitude,
       status AS category,
       CASE status WHEN 'freeflow' THEN '#0CAF6D' WHEN 'heavy' THEN '#D97706' WHEN 'congested' THEN '#DC2626'
                   ELSE '#9CA3AF' END AS colour,
       avg_speed AS marker_size
FROM located
UNION ALL
SELECT site_id, 'zone', NULL, zone_id, zone_name, latitude, longitude, risk_label,
       CASE risk_label WHEN 'normal' THEN '#0CAF6D' WHEN 'watch' THEN '#D97706' WHEN 'critical' THEN '#DC2626'
                       ELSE '#9CA3AF' END,
       marker_size
FROM {zone_scores} ANTI JOIN located USING (site_id)
