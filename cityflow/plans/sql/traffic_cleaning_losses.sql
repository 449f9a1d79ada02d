SELECT site_id, outcome, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share
FROM (
    SELECT site_id,
           CASE WHEN obs_ts IS NULL THEN 'no_time' WHEN avg_speed IS NULL THEN 'no_speed'
                WHEN travel_time IS NULL THEN 'no_travel_time'
                WHEN row_number() OVER (PARTITION BY reading_id) > 1 THEN 'duplicate'
                WHEN avg_speed > 130 THEN 'too_fast' ELSE 'kept' END AS outcome
    FROM {finite_readings}
)
GROUP BY site_id, outcome
