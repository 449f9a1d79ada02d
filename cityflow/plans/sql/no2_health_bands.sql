WITH counts AS (
    SELECT site_id, count(*) AS total, count(*) FILTER (nitrogen_dioxide < 10) AS good,
           count(*) FILTER (nitrogen_dioxide >= 10 AND nitrogen_dioxide < 25) AS moderate,
           count(*) FILTER (nitrogen_dioxide BETWEEN 25 AND 40) AS high,
           count(*) FILTER (nitrogen_dioxide > 40) AS very_high
    FROM {finite_hours}
    WHERE nitrogen_dioxide IS NOT NULL
    GROUP BY site_id
)
SELECT site_id, band, n_hours, n_hours / total AS share
FROM counts UNPIVOT (n_hours FOR band IN (good, moderate, high, very_high))
