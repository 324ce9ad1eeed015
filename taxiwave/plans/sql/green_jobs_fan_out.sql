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
read AS (SELECT count(*) AS n FROM green_records)
SELECT 'green_zone_trips_5m' AS job, (SELECT n FROM read) AS records_read,
       (SELECT count(*) FROM (SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, event_ts), PULocationID FROM timed_trips)) AS rows_written
UNION ALL
SELECT 'green_zone_sessions', (SELECT n FROM read),
       (SELECT count(*) FROM (SELECT DISTINCT PULocationID, sid FROM c))
UNION ALL
SELECT 'green_hourly_tips', (SELECT n FROM read),
       (SELECT count(*) FROM (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, event_ts) FROM timed_trips))
