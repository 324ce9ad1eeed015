WITH @ride_records,
ordered AS (
  SELECT *, max(event_ts) OVER (ORDER BY "timestamp", "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM timed_rides
)
SELECT "partition", "offset", event_ts,
       CASE WHEN m IS NULL OR event_ts >= m THEN 'on_time'
            WHEN time_bucket(INTERVAL 10 SECOND, event_ts) + INTERVAL 10 SECOND <= m - INTERVAL 5 SECOND THEN 'dropped'
            ELSE 'late_accepted' END AS status
FROM ordered
