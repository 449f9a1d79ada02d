CASE WHEN json_valid($1) THEN $1 END::JSON
