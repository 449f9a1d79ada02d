CASE WHEN NOT coalesce(low.$1 < high.$1, false) THEN 0
     WHEN d.$1 IS NOT NULL THEN least(greatest((d.$1 - low.$1) / (high.$1 - low.$1), 0), 1) END
