-- Ride deliveries whose payload is malformed.
WITH m AS (
  SELECT message_id, publish_time, event_time, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS parsed
  FROM ride_messages
), j AS (
  SELECT message_id, publish_time, event_time, payload, parsed,
         json_extract_string(jp, '$.ride_id') AS ride_id,
         json_extract_string(jp, '$.point_idx') AS t_point_idx,
         json_extract_string(jp, '$.latitude') AS t_latitude,
         json_extract_string(jp, '$.longitude') AS t_longitude,
         json_extract_string(jp, '$.timestamp') AS "timestamp",
         json_extract_string(jp, '$.meter_reading') AS t_meter_reading,
         json_extract_string(jp, '$.meter_increment') AS t_meter_increment,
         json_extract_string(jp, '$.ride_status') AS ride_status,
         json_extract_string(jp, '$.passenger_count') AS t_passenger_count
  FROM (SELECT *, CASE WHEN parsed THEN payload ELSE '{}' END AS jp FROM m) WHERE parsed
), ok AS (
  SELECT *,
         parsed AND (t_point_idx IS NULL OR TRY_CAST(t_point_idx AS DOUBLE) = floor(TRY_CAST(t_point_idx AS DOUBLE)))
         AND (t_passenger_count IS NULL OR TRY_CAST(t_passenger_count AS DOUBLE) = floor(TRY_CAST(t_passenger_count AS DOUBLE)))
         AND (t_latitude IS NULL OR TRY_CAST(t_latitude AS DOUBLE) IS NOT NULL)
         AND (t_longitude IS NULL OR TRY_CAST(t_longitude AS DOUBLE) IS NOT NULL)
         AND (t_meter_reading IS NULL OR TRY_CAST(t_meter_reading AS DOUBLE) IS NOT NULL)
         AND (t_meter_increment IS NULL OR TRY_CAST(t_meter_increment AS DOUBLE) IS NOT NULL) AS valid
  FROM j
), r AS (
  SELECT message_id, publish_time, event_time, ride_id,
         CAST(TRY_CAST(t_point_idx AS DOUBLE) AS BIGINT) AS point_idx,
         TRY_CAST(t_latitude AS DOUBLE) AS latitude, TRY_CAST(t_longitude AS DOUBLE) AS longitude,
         "timestamp",
         TRY_CAST(t_meter_reading AS DOUBLE) AS meter_reading, TRY_CAST(t_meter_increment AS DOUBLE) AS meter_increment,
         ride_status,
         CAST(TRY_CAST(t_passenger_count AS DOUBLE) AS BIGINT) AS passenger_count
  FROM ok WHERE valid
)
SELECT message_id, publish_time, payload AS value FROM m WHERE NOT coalesce(parsed, false)
UNION ALL
SELECT message_id, publish_time, payload AS value FROM ok WHERE NOT valid
