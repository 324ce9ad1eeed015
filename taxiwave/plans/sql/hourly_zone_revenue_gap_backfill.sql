WITH @ride_records,
g AS (
  SELECT (SELECT max(window_start) FROM zone_revenue_hourly) + INTERVAL 1 HOUR AS g0,
         (SELECT max(event_ts) FROM timed_rides) AS g1
),
gap AS (
  SELECT time_bucket(INTERVAL 1 HOUR, g0) AS lo,
         CASE WHEN time_bucket(INTERVAL 1 HOUR, g1) = g1 THEN g1
              ELSE time_bucket(INTERVAL 1 HOUR, g1) + INTERVAL 1 HOUR END AS hi
  FROM g
),
new_rows AS (
  SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, PULocationID,
         count(*) AS num_trips,
         CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
  FROM timed_rides, gap WHERE event_ts >= gap.lo AND event_ts < gap.hi GROUP BY 1, 2
)
SELECT s.* FROM zone_revenue_hourly s
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.window_start = s.window_start
                                            AND n.PULocationID IS NOT DISTINCT FROM s.PULocationID)
UNION ALL
SELECT * FROM new_rows
