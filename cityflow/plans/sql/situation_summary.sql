SELECT site_id, obs_ts, risk_label,
       if(risk_label IS NULL, 'The risk score is unavailable.',
          printf('Risk is %s at %.0f/100, mainly from %s (pollution %.0f, %s traffic %.0f).',
                 risk_label, round(p.pressure_score), dominant_factor, round(pollution_score), traffic_source,
                 round(traffic_score)))
       || if(nitrogen_dioxide > 40, printf(' NO2 is at %.1f µg/m³, above the limit of 40.', nitrogen_dioxide), '')
       || if(@rush(obs_ts), ' It is rush hour.', '')
       || if(precipitation > 0, ' Rain is washing the air.', '') AS summary
FROM {latest_pressure} AS p JOIN {decision_context} USING (site_id, obs_ts)
