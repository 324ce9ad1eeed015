WITH @live_ride_records,
arrivals AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 1 HOUR AS window_end,
         row_number() OVER arrival AS i,
         max(event_ts) OVER (arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM timed_rides WINDOW arrival AS (ORDER BY "timestamp", "partition", "offset")
),
kept AS (SELECT * FROM arrivals WHERE m IS NULL OR window_end > m - INTERVAL 605 SECOND),
closings AS (
  SELECT h.window_end, min(a.i) AS closed FROM (SELECT DISTINCT window_end FROM kept) h
  LEFT JOIN arrivals a ON a.event_ts >= h.window_end + INTERVAL 5 SECOND GROUP BY 1
),
published AS (
  SELECT k.window_end, PULocationID, total_amount, greatest(i, closed) AS place
  FROM (SELECT k.*, coalesce(closed, (SELECT max(i) + 1 FROM arrivals)) AS closed FROM kept k JOIN closings USING (window_end)) k
),
changes AS (
  SELECT window_end, PULocationID, place, count(*) AS trips, sum(CAST(total_amount AS DECIMAL(18,2))) AS amount
  FROM published GROUP BY 1, 2, 3
)
SELECT changes.window_end - INTERVAL 1 HOUR AS window_start, changes.PULocationID, row_number() OVER versions AS version,
       CAST(sum(trips) OVER versions AS BIGINT) AS num_trips, CAST(sum(amount) OVER versions AS DOUBLE) AS total_revenue,
       a."timestamp" AS published_at
FROM changes LEFT JOIN arrivals a ON a.i = place
WINDOW versions AS (PARTITION BY changes.window_end, changes.PULocationID ORDER BY place)
