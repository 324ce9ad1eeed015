WITH @ride_records,
fresh AS (
  SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS w, PULocationID AS z, count(*) AS trips,
         CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
  FROM timed_rides GROUP BY 1, 2
),
stored AS (SELECT window_start AS w, PULocationID AS z, num_trips AS trips, total_revenue AS revenue FROM zone_revenue_hourly)
SELECT w, z, 'missing', NULL, trips, NULL, revenue FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.w = f.w AND s.z IS NOT DISTINCT FROM f.z)
UNION ALL
SELECT w, z, 'extra', trips, NULL, revenue, NULL FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE s.w = f.w AND s.z IS NOT DISTINCT FROM f.z)
UNION ALL
SELECT s.w, s.z, 'changed', s.trips, f.trips, s.revenue, f.revenue FROM stored s JOIN fresh f ON s.w = f.w AND s.z IS NOT DISTINCT FROM f.z
WHERE s.trips IS DISTINCT FROM f.trips OR (s.revenue IS NULL) <> (f.revenue IS NULL)
   OR coalesce(abs(s.revenue - f.revenue) >= 0.005, false)
