WITH @ride_records
SELECT PULocationID, DOLocationID, trip_distance, total_amount, epoch_ms(ms) AS pickup_datetime
FROM ride_records WHERE decodable
