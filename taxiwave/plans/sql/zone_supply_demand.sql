WITH ends AS (
  SELECT tpep_pickup_datetime AS t, PULocationID AS zone, 1 AS p, 0 AS d FROM yellow_trips
  UNION ALL SELECT tpep_dropoff_datetime, DOLocationID, 0, 1 FROM yellow_trips
  UNION ALL SELECT lpep_pickup_datetime, PULocationID, 1, 0 FROM green_trips
  UNION ALL SELECT lpep_dropoff_datetime, DOLocationID, 0, 1 FROM green_trips
)
SELECT time_bucket(INTERVAL 15 MINUTE, t) AS window_start, zone, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs
FROM ends WHERE t IS NOT NULL GROUP BY 1, 2
