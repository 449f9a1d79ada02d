WITH days AS (
    SELECT obs_ts::DATE AS obs_date, site_id, avg(score) AS mean_score, count(*) AS n_hours
    FROM (
        SELECT *, 38 * no2_scaled + 24 * pm10_scaled + 24 * pm2_5_scaled + 14 * co_scaled AS score
        FROM {env_minmax_network}
    )
    WHERE score IS NOT NULL
    GROUP BY ALL
)
SELECT obs_date, site_id, site_name,
       (row_number() OVER (PARTITION BY obs_date ORDER BY round(mean_score, 9) DESC, site_id))::INT AS site_rank,
       mean_score, n_hours
FROM days LEFT JOIN sites USING (site_id)
QUALIFY site_rank <= 10
