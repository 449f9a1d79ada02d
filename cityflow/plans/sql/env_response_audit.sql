SELECT feed, run_id, site_id, verdict,
       CASE WHEN verdict = 'ok' THEN len(instants)::INT END AS entries,
       CASE WHEN verdict = 'ok' THEN list_count(instants)::INT END AS readable_entries,
       CASE WHEN verdict = 'ok' THEN list_sort(lacking) END AS absent_measures
FROM {feed_arrays}
