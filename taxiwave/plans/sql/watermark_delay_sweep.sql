WITH @ride_records,
ordered AS (
  SELECT *, max(event_ts) OVER (ORDER BY "timestamp", "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM timed_rides
),
grid AS (
  SELECT w.window_seconds, d.delay_seconds
  FROM (VALUES (10), (3600)) w(window_seconds), (VALUES (0), (1), (2), (5), (10), (30), (60)) d(delay_seconds)
),
labelled AS (
  SELECT g.window_seconds, g.delay_seconds,
         CASE WHEN m IS NULL OR event_ts >= m THEN 'on_time'
              WHEN (epoch_us(event_ts) // (g.window_seconds::BIGINT * 1000000)) * (g.window_seconds::BIGINT * 1000000)
                   + g.window_seconds::BIGINT * 1000000 <= epoch_us(m) - g.delay_seconds::BIGINT * 1000000 THEN 'dropped'
              ELSE 'late_accepted' END AS status
  FROM ordered, grid g
)
SELECT CAST(window_seconds AS INTEGER) AS window_seconds, CAST(delay_seconds AS INTEGER) AS delay_seconds,
       count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late_accepted') AS late_accepted,
       count(*) FILTER (WHERE status = 'dropped') AS dropped
FROM labelled GROUP BY 1, 2
