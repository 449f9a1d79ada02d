WITH reports AS (
    SELECT report_id, site_id, @document(body) AS document,
           ['boosted_trees', 'leafwise_boosting', 'ordered_boosting', 'random_forest', 'ridge', 'neural_network']
               AS models
    FROM model_reports
), entries AS (
    SELECT *, document -> ('$.' || model || '.metrics') AS m
    FROM (SELECT *, unnest(models) AS model, generate_subscripts(models, 1) AS place FROM reports)
    WHERE json_type(document) = 'OBJECT'
)
SELECT report_id, site_id, model, @number((m ->> 'MAE')) AS mae, @number((m ->> 'RMSE')) AS rmse,
       @number((m ->> 'R2')) AS r2, @number((m ->> 'training_time_sec')) AS seconds,
       @number((m ->> 'CV_Mean')) AS cv_r2_mean, @number((m ->> 'CV_Std')) AS cv_r2_std,
       if(r2 IS NULL, NULL, row_number() OVER (PARTITION BY report_id ORDER BY r2 DESC NULLS LAST, place))::INT
           AS model_rank
FROM entries
