WITH @ride_records
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, count(*) AS total_trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM timed_rides GROUP BY 1 ORDER BY 1
