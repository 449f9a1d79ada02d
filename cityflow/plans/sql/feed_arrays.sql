WITH responses AS (
    SELECT 'weather' AS feed, * FROM weather_responses UNION SELECT 'air', * FROM air_responses
), documents AS (
    SELECT feed, run_id, site_id, fetched_at, @document(body) AS document FROM responses
), arrays AS (
    SELECT *, @hourly_array(time) AS times,
           CASE feed
               WHEN 'weather' THEN MAP {
                   'temperature_2m': @hourly_array(temperature_2m), 'precipitation': @hourly_array(precipitation),
                   'wind_speed_10m': @hourly_array(wind_speed_10m)}
               ELSE MAP {
                   'pm10': @hourly_array(pm10), 'pm2_5': @hourly_array(pm2_5),
                   'carbon_monoxide': @hourly_array(carbon_monoxide),
                   'nitrogen_dioxide': @hourly_array(nitrogen_dioxide), 'ozone': @hourly_array(ozone),
                   'sulphur_dioxide': @hourly_array(sulphur_dioxide)}
           END AS measures
    FROM documents
), timed AS (
    SELECT *, [@instant(entry) FOR entry IN times] AS instants FROM arrays
)
SELECT feed, run_id, site_id, fetched_at, instants, measures,
       [name FOR name IN map_keys(measures) IF measures[name] IS NULL] AS lacking,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(document, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
            WHEN times IS NULL THEN 'no_time'
            WHEN list_bool_or([len(series) <> len(times) FOR series IN map_values(measures)]) THEN 'ragged'
            WHEN list_count(instants) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict
FROM timed
