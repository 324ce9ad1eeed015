WITH @green_records,
b AS (
  SELECT PULocationID, event_ts AS t, "partition", "offset",
         CASE WHEN t - lag(t) OVER (PARTITION BY PULocationID ORDER BY t, "partition", "offset")
                   <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS opens
  FROM timed_trips
),
c AS (
  SELECT *, sum(opens) OVER (PARTITION BY PULocationID ORDER BY t, "partition", "offset") AS sid FROM b
),
new_rows AS (
  SELECT min(t) AS window_start, max(t) + INTERVAL 5 MINUTE AS window_end, PULocationID, count(*) AS num_trips
  FROM c GROUP BY PULocationID, sid
)
SELECT s.* FROM zone_sessions_5m s
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.PULocationID IS NOT DISTINCT FROM s.PULocationID
                                            AND s.window_start < n.window_end AND n.window_start < s.window_end)
  AND NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.PULocationID IS NOT DISTINCT FROM s.PULocationID
                                            AND n.window_start = s.window_start AND n.window_end = s.window_end)
UNION ALL
SELECT * FROM new_rows
