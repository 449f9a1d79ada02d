SELECT site_id, obs_ts, @label(p.pressure_score) AS risk_label,
       CASE WHEN pollution_score >= traffic_score THEN 'pollution' WHEN p.pressure_score IS NOT NULL THEN 'traffic' END
           AS dominant_factor,
       if(nitrogen_dioxide > 40, ['no2_above_limit'], []) || if(@rush(obs_ts), ['rush_hour'], [])
           || if(precipitation > 0, ['rain'], []) AS facts
FROM {pressure_score} AS p JOIN {usable_hours} USING (site_id, obs_ts)
