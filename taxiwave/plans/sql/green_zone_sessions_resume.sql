WITH @green_records,
ordered AS (
  SELECT *, max(event_ts) OVER (ORDER BY "timestamp", "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM timed_trips
),
kept AS (
  SELECT * FROM ordered WHERE m IS NULL OR event_ts + INTERVAL 5 MINUTE > m - INTERVAL 5 SECOND
),
b AS (
  SELECT PULocationID, event_ts AS t, "partition", "offset",
         CASE WHEN t - lag(t) OVER (PARTITION BY PULocationID ORDER BY t, "partition", "offset")
                   <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS opens
  FROM kept
),
c AS (
  SELECT *, sum(opens) OVER (PARTITION BY PULocationID ORDER BY t, "partition", "offset") AS sid FROM b
),
s AS (
  SELECT min(t) AS window_start, max(t) + INTERVAL 5 MINUTE AS window_end, PULocationID, count(*) AS num_trips
  FROM c GROUP BY PULocationID, sid
)
SELECT * FROM s WHERE window_end <= (SELECT max(event_ts) FROM timed_trips) - INTERVAL 5 SECOND
