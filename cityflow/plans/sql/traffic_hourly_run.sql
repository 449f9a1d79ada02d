WITH clean AS (
    SELECT site_id, avg_speed, status FROM {traffic_clean}
    UNION ALL
    SELECT site_id, avg_speed, lower(@stripped(status)) FROM {new_traffic_records}
    WHERE obs_ts IS NOT NULL AND travel_time IS NOT NULL AND avg_speed <= 130
), judged AS (
    SELECT site_id, count(avg_speed) AS clean_rows,
           CASE WHEN clean_rows = 0 THEN 'no_rows' WHEN min(avg_speed) < 0 THEN 'speed_out_of_range'
                WHEN bool_or(NOT @valid_status(status)) THEN 'invalid_status' ELSE 'pass' END AS verdict
    FROM sites LEFT JOIN clean USING (site_id)
    GROUP BY site_id
)
SELECT site_id, (SELECT count(*) FROM {new_traffic_records} AS n WHERE n.site_id = judged.site_id) AS inserted_rows,
       clean_rows, verdict, if(verdict = 'pass', clean_rows, 0) AS published_rows
FROM judged
