-- Distinct green-trip records, decoded; event time parsed strictly.
green_records AS (
  SELECT topic, "partition", "offset", "timestamp", v, decodable,
         CASE WHEN decodable THEN v->>'$.lpep_pickup_datetime' END AS lpep_pickup_datetime,
         CASE WHEN decodable THEN v->>'$.lpep_dropoff_datetime' END AS lpep_dropoff_datetime,
         CASE WHEN decodable THEN pu END AS PULocationID,
         CASE WHEN decodable THEN dol END AS DOLocationID,
         CASE WHEN decodable THEN pc END AS passenger_count,
         CASE WHEN decodable THEN TRY_CAST(v->>'$.trip_distance' AS DOUBLE) END AS trip_distance,
         CASE WHEN decodable THEN TRY_CAST(v->>'$.tip_amount' AS DOUBLE) END AS tip_amount,
         CASE WHEN decodable THEN TRY_CAST(v->>'$.total_amount' AS DOUBLE) END AS total_amount,
         CASE WHEN decodable AND regexp_full_match(v->>'$.lpep_pickup_datetime', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_STRPTIME(v->>'$.lpep_pickup_datetime', '%Y-%m-%d %H:%M:%S') END AS event_ts,
         CASE WHEN decodable THEN v->>'$.trip_distance' END AS distance_text
  FROM (
    SELECT *,
           CASE WHEN TRY_CAST(v->>'$.PULocationID' AS DECIMAL(38,6)) = floor(TRY_CAST(v->>'$.PULocationID' AS DECIMAL(38,6)))
                THEN TRY_CAST(TRY_CAST(v->>'$.PULocationID' AS DECIMAL(38,6)) AS INTEGER) END AS pu,
           CASE WHEN TRY_CAST(v->>'$.DOLocationID' AS DECIMAL(38,6)) = floor(TRY_CAST(v->>'$.DOLocationID' AS DECIMAL(38,6)))
                THEN TRY_CAST(TRY_CAST(v->>'$.DOLocationID' AS DECIMAL(38,6)) AS INTEGER) END AS dol,
           CASE WHEN TRY_CAST(v->>'$.passenger_count' AS DECIMAL(38,6)) = floor(TRY_CAST(v->>'$.passenger_count' AS DECIMAL(38,6)))
                THEN TRY_CAST(TRY_CAST(v->>'$.passenger_count' AS DECIMAL(38,6)) AS INTEGER) END AS pc
    FROM (
      SELECT topic, "partition", "offset", "timestamp",
             CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS v,
             coalesce(json_type(jv) = 'OBJECT', false) AS decodable
      FROM (SELECT *, CASE WHEN json_valid(v) THEN v END AS jv FROM (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
                   decode(value) AS v
            FROM green_topic))
    )
  )
),
timed_trips AS (
  SELECT * FROM green_records WHERE decodable AND event_ts IS NOT NULL
)
