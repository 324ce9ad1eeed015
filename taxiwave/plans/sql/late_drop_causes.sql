WITH @green_records,
arrivals AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) + INTERVAL 5 MINUTE AS window_end,
         row_number() OVER arrival AS i,
         max(event_ts) OVER (arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM timed_trips WINDOW arrival AS (ORDER BY "timestamp", "partition", "offset")
),
lost AS (SELECT window_end, count(*) AS n FROM arrivals WHERE window_end <= m - INTERVAL 5 SECOND GROUP BY 1),
closings AS (
  SELECT lost.window_end, n, min(a.i) AS i FROM lost JOIN arrivals a ON a.event_ts >= lost.window_end + INTERVAL 5 SECOND GROUP BY 1, 2
)
SELECT "partition", "offset", event_ts, CAST(epoch(event_ts) - epoch(m) AS BIGINT) AS jump_seconds,
       count(*) AS windows, CAST(sum(n) AS BIGINT) AS dropped
FROM closings JOIN arrivals USING (i) GROUP BY ALL
