WITH @green_records,
ordered AS (
  SELECT *, max(event_ts) OVER (ORDER BY "timestamp", "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM timed_trips
)
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, PULocationID, count(*) AS num_trips
FROM ordered
WHERE m IS NULL OR time_bucket(INTERVAL 5 MINUTE, event_ts) + INTERVAL 5 MINUTE > m - INTERVAL 5 SECOND
GROUP BY 1, 2
HAVING time_bucket(INTERVAL 5 MINUTE, event_ts) + INTERVAL 5 MINUTE
       <= (SELECT max(event_ts) FROM timed_trips) - INTERVAL 5 SECOND
