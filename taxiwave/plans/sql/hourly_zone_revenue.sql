WITH @ride_records
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, PULocationID,
       count(*) AS num_trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM timed_rides GROUP BY 1, 2
