CASE WHEN avg_speed IS NULL OR max_speed IS NULL OR max_speed = 0 THEN 0
     ELSE least(greatest(1 - avg_speed / max_speed, 0), 1) END
