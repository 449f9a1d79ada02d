WITH documents AS (
    SELECT doc_id, site_id, @document(body) AS document FROM traffic_documents
), holders AS (
    SELECT doc_id, site_id,
           CASE WHEN len(json_keys(document, '$.fields')) > 0 THEN document -> 'fields' ELSE document END AS f
    FROM documents
), texts AS (
    SELECT doc_id, site_id,
           coalesce(f ->> 'datetime', f ->> '$."Date/Heure"') AS obs_ts,
           coalesce(f ->> 'denomination', f ->> 'route', f ->> 'Route') AS route,
           coalesce(f ->> 'averagevehiclespeed', f ->> 'avg_vehicle_speed_kmh',
                    f ->> '$."Vitesse Moyenne (km/h)"') AS avg_speed,
           coalesce(f ->> 'vitesse_maxi', f ->> 'max_speed_kmh', f ->> '$."Vitesse Max (km/h)"') AS max_speed,
           coalesce(f ->> 'traveltime', f ->> 'travel_time_s', f ->> '$."Temps de Trajet (s)"') AS travel_time,
           coalesce(f ->> 'traveltimereliability', f ->> 'reliability_pct', f ->> '$."Fiabilité (%)"',
                    f ->> '$."FiabilitÃ© (%)"') AS reliability,
           coalesce(f ->> 'trafficstatus', f ->> 'traffic_status', f ->> '$."Statut Trafic"') AS status,
           coalesce(f ->> 'hierarchie', f ->> 'Hiérarchie', f ->> 'HiÃ©rarchie') AS road_class,
           coalesce(f ->> '$.geo_point_2d.lat', f ->> '$.geo_point_2d[0]', f ->> 'latitude',
                    f ->> 'Latitude') AS latitude,
           coalesce(f ->> '$.geo_point_2d.lon', f ->> '$.geo_point_2d[1]', f ->> 'longitude',
                    f ->> 'Longitude') AS longitude
    FROM holders
)
SELECT * REPLACE (
    @instant(obs_ts) AS obs_ts, @number(avg_speed) AS avg_speed, @number(max_speed) AS max_speed,
    @number(travel_time) AS travel_time, @number(reliability) AS reliability,
    @number(latitude) AS latitude, @number(longitude) AS longitude
)
FROM texts
