CASE WHEN min($1) OVER () < max($1) OVER () THEN ($1 - avg($1) OVER ()) / stddev_pop($1) OVER () ELSE 0 END
