WITH @live_ride_records,
arrivals AS (SELECT *, row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS i FROM timed_rides),
hours AS (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start FROM arrivals),
passed AS (
  SELECT window_start, p."partition", min(a.i) AS i
  FROM hours CROSS JOIN (SELECT DISTINCT "partition" FROM ride_live_topic) p
  LEFT JOIN arrivals a ON a."partition" = p."partition" AND a.event_ts >= window_start + INTERVAL 3605 SECOND
  GROUP BY 1, 2
),
moments AS (SELECT window_start, min(i) AS ready, CASE WHEN count(i) = count(*) THEN max(i) END AS published FROM passed GROUP BY 1)
SELECT window_start, r."timestamp" AS ready_at, p."timestamp" AS published_at, p."partition" AS held_by,
       count(*) AS num_trips, count(*) FILTER (WHERE a.i > m.published) AS missed
FROM moments m JOIN arrivals a ON time_bucket(INTERVAL 1 HOUR, a.event_ts) = window_start
LEFT JOIN arrivals r ON r.i = m.ready LEFT JOIN arrivals p ON p.i = m.published
GROUP BY ALL
