WITH @green_records
SELECT "partition", "offset", lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, tip_amount, total_amount, event_ts
FROM green_records WHERE decodable
