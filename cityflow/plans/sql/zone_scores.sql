WITH scored AS (
    SELECT zone_id, site_id, zone_name, @finite(latitude) AS latitude, @finite(longitude) AS longitude,
           CASE WHEN isfinite(weight) AND pressure_score IS NOT NULL
                THEN round(least(greatest(pressure_score * weight, 0), 100), 1) END AS zone_score
    FROM zones JOIN {latest_pressure} USING (site_id)
)
SELECT *, @label(zone_score) AS risk_label, 18 + zone_score / 3 AS marker_size FROM scored
