CASE WHEN $1 >= 65 THEN 'critical' WHEN $1 >= 35 THEN 'watch' WHEN $1 < 35 THEN 'normal' END
