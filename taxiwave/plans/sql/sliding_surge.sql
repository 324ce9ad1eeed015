WITH @ride_records,
w AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - i * INTERVAL 15 MINUTE AS window_start, PULocationID,
         count(*) AS num_trips
  FROM timed_rides, range(4) r(i) GROUP BY 1, 2
),
b AS (
  SELECT w.window_start, w.PULocationID, w.num_trips,
         coalesce((SELECT sum(p.num_trips) FROM w p
                   WHERE p.PULocationID IS NOT DISTINCT FROM w.PULocationID
                     AND p.window_start >= w.window_start - INTERVAL 60 MINUTE
                     AND p.window_start <= w.window_start - INTERVAL 15 MINUTE), 0) / 4.0 AS baseline
  FROM w
)
SELECT window_start, PULocationID, num_trips, CAST(baseline AS DOUBLE) AS baseline,
       baseline > 0 AND num_trips > 2.0 * baseline AS surge
FROM b
