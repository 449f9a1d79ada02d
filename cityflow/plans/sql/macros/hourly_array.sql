CASE WHEN json_type(document, '$.hourly.$1') = 'ARRAY' THEN json_extract_string(document, '$.hourly.$1[*]') END
