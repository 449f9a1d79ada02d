CASE $1 WHEN 'freeflow' THEN 0 WHEN 'heavy' THEN 65 WHEN 'congested' THEN 100 ELSE 35 END::DOUBLE
