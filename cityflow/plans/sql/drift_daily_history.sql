WITH dates AS (
    SELECT DISTINCT site_id, obs_ts::DATE AS run_date, min(obs_ts::DATE) OVER (PARTITION BY site_id) AS first_date
    FROM {model_input_rows}
), compared AS (
    SELECT site_id, run_date, first_date, variable, value, if(obs_ts::DATE = first_date, value, NULL) AS early,
           count(*) OVER (PARTITION BY site_id, run_date, variable) AS n_rows
    FROM dates JOIN @model_variables({model_input_rows}) USING (site_id)
    WHERE obs_ts::DATE <= run_date
)
SELECT site_id, run_date, n_rows, count(*) FILTER (alerted AND alert_type = 'mean_shift') AS mean_alerts,
       count(*) FILTER (alerted AND alert_type = 'std_shift') AS std_alerts,
       CASE WHEN run_date = first_date THEN 'REFERENCE_CREATED' WHEN bool_or(alerted) THEN 'DRIFT_DETECTED'
            ELSE 'OK' END AS status
FROM @shifts(compared)
GROUP BY site_id, run_date, first_date, n_rows
