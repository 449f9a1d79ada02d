SELECT site_id, count(*) AS n_hours, avg(traffic_proxy_score) - avg(traffic_score) AS bias,
       avg(abs(traffic_proxy_score - traffic_score)) AS mae,
       max(abs(traffic_proxy_score - traffic_score)) AS worst_error
FROM {pressure_score}
WHERE traffic_source = 'real'
GROUP BY site_id
