SELECT site_id, variable, avg(value) AS mean_value, @deviation(value) AS std_value, min(value) AS min_value,
       max(value) AS max_value, count(*) - count(value) AS null_count
FROM @model_variables({env_hour_features})
GROUP BY site_id, variable
