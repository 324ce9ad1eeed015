WITH @live_ride_records,
batches AS (
  SELECT segment, row_number() OVER (ORDER BY segment) AS n FROM (SELECT DISTINCT segment FROM ride_live_topic)
),
placed AS (
  SELECT r.*, n, time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start
  FROM timed_rides r JOIN (SELECT DISTINCT "partition", "offset", segment FROM ride_live_topic) USING ("partition", "offset")
  JOIN batches USING (segment)
),
latest AS (SELECT b.n, max(event_ts) - INTERVAL 5 SECOND AS t FROM batches b LEFT JOIN placed USING (n) GROUP BY 1),
marks AS (
  SELECT n, greatest(TIMESTAMP '1970-01-01', max(t) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM latest
)
SELECT window_start, PULocationID, count(*) AS num_trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM placed JOIN marks ON marks.n = greatest(placed.n - 1, 1)
WHERE window_start + INTERVAL 1 HOUR > mark
  AND window_start + INTERVAL 1 HOUR <= (SELECT greatest(TIMESTAMP '1970-01-01', max(t)) FROM latest)
GROUP BY 1, 2
