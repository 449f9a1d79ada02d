WITH responses AS (
    SELECT response_id, site_id, json_extract(@document(body), '$.records[*]') AS records
    FROM (SELECT DISTINCT * FROM traffic_responses)
), elements AS (
    SELECT response_id, site_id, generate_subscripts(records, 1) - 1 AS position, unnest(records) -> 'fields' AS f
    FROM responses
), points AS (
    SELECT *, coalesce(f ->> '$.geo_point_2d.lat', f ->> '$.geo_point_2d[0]') AS lat,
           coalesce(f ->> '$.geo_point_2d.lon', f ->> '$.geo_point_2d[1]') AS lon
    FROM elements
)
SELECT response_id, site_id, position::INT AS position, @instant((f ->> 'datetime')) AS obs_ts,
       f ->> 'denomination' AS route, @number((f ->> 'averagevehiclespeed')) AS avg_speed,
       @number((f ->> 'vitesse_maxi')) AS max_speed, @number((f ->> 'traveltime')) AS travel_time,
       @number((f ->> 'traveltimereliability')) AS reliability, f ->> 'trafficstatus' AS status,
       f ->> 'hierarchie' AS road_class, @number(lat) AS latitude, @number(lon) AS longitude,
       regexp_replace(json_normalize(f ->> 'geo_shape'), '(\d)\.0\b', '\1', 'g') AS geo_shape
FROM points
