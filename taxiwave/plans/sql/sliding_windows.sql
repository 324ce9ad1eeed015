WITH @ride_records
SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - i * INTERVAL 15 MINUTE AS window_start,
       time_bucket(INTERVAL 15 MINUTE, event_ts) - i * INTERVAL 15 MINUTE + INTERVAL 1 HOUR AS window_end,
       count(*) AS num_trips
FROM timed_rides, range(4) r(i) GROUP BY 1, 2
