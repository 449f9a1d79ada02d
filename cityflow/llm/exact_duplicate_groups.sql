WITH texts AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER preference AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       row_number() OVER preference = 1 AS kept,
       sha256(normalised) AS text_sha256
FROM texts
WINDOW preference AS (PARTITION BY normalised ORDER BY characters DESC, doc_id NULLS LAST)
