WITH extended AS (
    FROM {usable_hours}
    UNION ALL
    FROM {upserted_hours} ANTI JOIN env_hours USING (site_id, obs_ts)
    WHERE temperature_2m + precipitation + wind_speed_10m + carbon_monoxide + ozone + nitrogen_dioxide IS NOT NULL
), featured AS (
    FROM @model_features(extended)
), landed AS (
    SELECT site_id, obs_ts, true AS is_landed FROM env_hours
), compared AS (
    SELECT site_id, variable, value, if(is_landed, value, NULL) AS early
    FROM @model_variables(featured) LEFT JOIN landed USING (site_id, obs_ts)
), alerts AS (
    SELECT site_id, count(*) AS alerts FROM @shifts(compared) WHERE alerted GROUP BY site_id
)
SELECT site_id, count(*) AS n_rows, n_rows - count(is_landed) AS new_rows, coalesce(alerts, 0) AS alert_count,
       CASE WHEN new_rows = n_rows THEN 'REFERENCE_CREATED' WHEN alert_count > 0 THEN 'DRIFT_DETECTED' ELSE 'OK' END
           AS status
FROM extended LEFT JOIN landed USING (site_id, obs_ts) LEFT JOIN alerts USING (site_id)
GROUP BY site_id, alerts
