-- Distinct ride records, decoded: exact names, quoted numbers read as
-- numbers, integer fields integral only, event time from epoch milliseconds.
ride_records AS (
  SELECT topic, "partition", "offset", "timestamp", v, decodable,
         CASE WHEN decodable THEN pu END AS PULocationID,
         CASE WHEN decodable THEN dol END AS DOLocationID,
         CASE WHEN decodable THEN TRY_CAST(v->>'$.trip_distance' AS DOUBLE) END AS trip_distance,
         CASE WHEN decodable THEN TRY_CAST(v->>'$.total_amount' AS DOUBLE) END AS total_amount,
         CASE WHEN decodable THEN ms END AS ms,
         CASE WHEN decodable THEN epoch_ms(ms) END AS event_ts
  FROM (
    SELECT *,
           CASE WHEN TRY_CAST(v->>'$.PULocationID' AS DECIMAL(38,6)) = floor(TRY_CAST(v->>'$.PULocationID' AS DECIMAL(38,6)))
                THEN TRY_CAST(TRY_CAST(v->>'$.PULocationID' AS DECIMAL(38,6)) AS INTEGER) END AS pu,
           CASE WHEN TRY_CAST(v->>'$.DOLocationID' AS DECIMAL(38,6)) = floor(TRY_CAST(v->>'$.DOLocationID' AS DECIMAL(38,6)))
                THEN TRY_CAST(TRY_CAST(v->>'$.DOLocationID' AS DECIMAL(38,6)) AS INTEGER) END AS dol,
           CASE WHEN TRY_CAST(v->>'$.tpep_pickup_datetime' AS DECIMAL(38,6)) = floor(TRY_CAST(v->>'$.tpep_pickup_datetime' AS DECIMAL(38,6)))
                THEN TRY_CAST(TRY_CAST(v->>'$.tpep_pickup_datetime' AS DECIMAL(38,6)) AS BIGINT) END AS ms
    FROM (
      SELECT topic, "partition", "offset", "timestamp",
             CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS v,
             coalesce(json_type(jv) = 'OBJECT', false) AS decodable
      FROM (SELECT *, CASE WHEN json_valid(v) THEN v END AS jv FROM (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
                   decode(value) AS v
            FROM ride_topic))
    )
  )
),
timed_rides AS (
  SELECT * FROM ride_records WHERE decodable AND ms IS NOT NULL
)
