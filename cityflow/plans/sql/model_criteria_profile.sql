SELECT report_id, model, r2, 1 - mae / nullif(max(mae) OVER report, 0) AS mae_score,
       1 - rmse / nullif(max(rmse) OVER report, 0) AS rmse_score, if(cv_r2_mean > 0, cv_r2_mean, 0) AS cv_score,
       if(seconds <> 0 AND max(seconds) OVER report <> 0, 1 - seconds / max(seconds) OVER report, 0) AS speed_score
FROM {model_leaderboard}
WHERE model_rank IS NOT NULL
WINDOW report AS (PARTITION BY report_id)
