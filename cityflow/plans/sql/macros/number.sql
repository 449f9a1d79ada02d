CASE WHEN regexp_full_match($1, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(try_cast($1 AS DOUBLE))
     THEN try_cast($1 AS DOUBLE) END
