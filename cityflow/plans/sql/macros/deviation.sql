CASE WHEN count($1) < 2 THEN NULL WHEN min($1) = max($1) THEN 0 ELSE stddev_samp($1) END
