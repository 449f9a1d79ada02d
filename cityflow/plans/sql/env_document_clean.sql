WITH earliest AS (
    SELECT * EXCLUDE (doc_id) FROM {typed_env_documents}
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY site_id, obs_ts)
)
SELECT * FROM @model_features(earliest)
