WITH trips AS (SELECT *, date_trunc('second', lpep_pickup_datetime) AS t FROM green_trips),
timed AS (SELECT *, lag(t) OVER (PARTITION BY PULocationID ORDER BY t) AS before FROM trips WHERE t IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR t - before > INTERVAL 5 MINUTE) OVER (
           PARTITION BY PULocationID ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM timed
),
windows AS (
  SELECT 'busiest_window' AS answer, time_bucket(INTERVAL 5 MINUTE, t) AS window_start, NULL::TIMESTAMP AS window_end, PULocationID, count(*) AS value
  FROM timed GROUP BY ALL
  UNION ALL
  SELECT 'longest_session', min(t), max(t), PULocationID, count(*) FROM numbered GROUP BY PULocationID, session
  UNION ALL
  SELECT 'top_tip_hour', time_bucket(INTERVAL 1 HOUR, t), NULL, NULL, sum(TRY_CAST(tip_amount AS DECIMAL(18,2))) FROM timed GROUP BY 2
)
SELECT 'messages_sent' AS answer, NULL::TIMESTAMP AS window_start, NULL::INTEGER AS PULocationID, count(*)::DOUBLE AS value FROM trips
UNION ALL
SELECT 'long_trips', NULL, NULL, count(*) FILTER (WHERE trip_distance > 5.0 AND isfinite(trip_distance)) FROM trips
UNION ALL
SELECT answer, window_start, PULocationID, value FROM windows
QUALIFY row_number() OVER (PARTITION BY answer ORDER BY value DESC NULLS LAST, window_start, window_end, PULocationID NULLS LAST) = 1
