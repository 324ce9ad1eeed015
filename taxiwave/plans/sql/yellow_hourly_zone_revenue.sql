SELECT time_bucket(INTERVAL 1 HOUR, tpep_pickup_datetime) AS window_start, PULocationID,
       count(*) AS num_trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
