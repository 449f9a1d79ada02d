WITH labelled AS (
    SELECT *, @label(pressure_score) AS risk_label FROM {latest_pressure}
), plans AS (
    SELECT *, CASE risk_label
        WHEN 'critical' THEN ['reduce_traffic', 'lower_speed_limits', 'alert_population', 'boost_public_transport']
        WHEN 'watch' THEN
            ['optimise_signals', if(@rush(obs_ts), 'extend_slow_zones', 'keep_slow_zones'), 'promote_soft_mobility']
        WHEN 'normal' THEN
            ['plan_prevention', 'analyse_trends', if(wind_speed_10m > 3, 'dispersion_good', 'dispersion_weak')]
    END AS codes
    FROM labelled
)
SELECT site_id, obs_ts, risk_label, generate_subscripts(codes, 1)::INT AS action_no, unnest(codes) AS action_code
FROM plans
