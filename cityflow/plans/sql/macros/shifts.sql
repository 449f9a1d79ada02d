SELECT *, CASE WHEN abs(baseline_value) > 1e-9 THEN 100 * abs(current_value / baseline_value - 1) END AS shift,
       coalesce(shift > threshold + 1e-9, false) AS alerted
FROM (
    SELECT * EXCLUDE (baselines, currents), unnest(['mean_shift', 'std_shift']) AS alert_type,
           unnest([20, 30]) AS threshold, unnest(baselines) AS baseline_value, unnest(currents) AS current_value
    FROM (
        SELECT * EXCLUDE (early, value), [avg(early), @deviation(early)] AS baselines,
               [avg(value), @deviation(value)] AS currents
        FROM $1
        GROUP BY ALL
    )
)
