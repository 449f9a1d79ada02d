CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?')
     THEN try_cast(regexp_replace($1, '^(.{16})([^:]|$)', '\1:00\2') AS TIMESTAMPTZ) END
