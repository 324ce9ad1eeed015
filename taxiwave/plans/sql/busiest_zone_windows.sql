WITH @green_records,
w AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, PULocationID, count(*) AS num_trips
  FROM timed_trips GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY num_trips DESC, window_start ASC, PULocationID ASC NULLS LAST) AS INTEGER) AS rank,
       window_start, PULocationID, num_trips
FROM w ORDER BY num_trips DESC, window_start ASC, PULocationID ASC NULLS LAST LIMIT 3
