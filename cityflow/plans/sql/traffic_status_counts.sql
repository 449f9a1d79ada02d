SELECT site_id, status, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share,
       (row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, status NULLS LAST))::INT AS status_rank,
       CASE status WHEN 'freeflow' THEN '#0CAF6D' WHEN 'heavy' THEN '#D97706' WHEN 'congested' THEN '#DC2626'
                   ELSE '#9CA3AF' END AS colour
FROM {traffic_clean}
GROUP BY site_id, status
