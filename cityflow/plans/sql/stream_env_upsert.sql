SELECT * FROM {finite_hours} ANTI JOIN {typed_env_documents} USING (site_id, obs_ts)
UNION ALL BY NAME
SELECT * FROM {typed_env_documents} QUALIFY doc_id = max(doc_id) OVER (PARTITION BY site_id, obs_ts)
