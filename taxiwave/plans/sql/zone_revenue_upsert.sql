WITH @ride_records,
new_rows AS (
  SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, PULocationID,
         count(*) AS num_trips,
         CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
  FROM timed_rides GROUP BY 1, 2
)
SELECT s.* FROM zone_revenue_hourly s
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.window_start = s.window_start
                                            AND n.PULocationID IS NOT DISTINCT FROM s.PULocationID)
UNION ALL
SELECT * FROM new_rows
