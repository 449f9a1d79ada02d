SELECT *, false AS appended FROM {env_hour_features}
UNION ALL
SELECT *, true FROM {env_document_clean} ANTI JOIN env_hours USING (site_id, obs_ts)
