WITH @ride_records,
ordered AS (
  SELECT *, max(event_ts) OVER (ORDER BY "timestamp", "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM timed_rides
),
kept AS (
  SELECT * FROM ordered
  WHERE m IS NULL OR time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 1 HOUR > m - INTERVAL 5 SECOND
)
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, PULocationID,
       count(*) AS num_trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM kept GROUP BY 1, 2
HAVING time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 1 HOUR
       <= (SELECT max(event_ts) FROM timed_rides) - INTERVAL 5 SECOND
