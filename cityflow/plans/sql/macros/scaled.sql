CASE WHEN min($1) OVER scope < max($1) OVER scope
     THEN ($1 - min($1) OVER scope) / (max($1) OVER scope - min($1) OVER scope)
     ELSE 0 END
