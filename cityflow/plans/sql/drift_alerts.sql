WITH compared AS (
    SELECT site_id, variable, value, if(obs_ts < TIMESTAMPTZ '2025-04-02 00:00:00+00', value, NULL) AS early
    FROM @model_variables({model_input_rows})
)
SELECT site_id, variable, alert_type, baseline_value, current_value, round(shift, 2) AS shift_pct
FROM @shifts(compared)
WHERE alerted
