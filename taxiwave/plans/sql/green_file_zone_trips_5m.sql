SELECT time_bucket(INTERVAL 5 MINUTE, date_trunc('second', lpep_pickup_datetime)) AS window_start, PULocationID,
       count(*) AS num_trips
FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
