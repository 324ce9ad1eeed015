WITH @ride_records,
one_run AS (
  SELECT PULocationID, DOLocationID, trip_distance, total_amount, epoch_ms(ms) AS pickup_datetime
  FROM ride_records WHERE decodable
)
SELECT * FROM one_run
UNION ALL
SELECT * FROM one_run
