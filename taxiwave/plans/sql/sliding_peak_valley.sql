WITH @ride_records,
w AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - i * INTERVAL 15 MINUTE AS window_start, count(*) AS num_trips
  FROM timed_rides, range(4) r(i) GROUP BY 1
)
SELECT * FROM (SELECT 'peak' AS kind, window_start, num_trips FROM w ORDER BY num_trips DESC, window_start LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'valley' AS kind, window_start, num_trips FROM w ORDER BY num_trips ASC, window_start LIMIT 1)
