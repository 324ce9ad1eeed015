WITH a AS (
  SELECT PULocationID, date_trunc('second', lpep_pickup_datetime) AS t
  FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL
),
b AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY PULocationID ORDER BY t) <= INTERVAL 5 MINUTE
                 THEN 0 ELSE 1 END AS opens
  FROM a
),
c AS (
  SELECT *, sum(opens) OVER (PARTITION BY PULocationID ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM b
)
SELECT min(t) AS window_start, max(t) + INTERVAL 5 MINUTE AS window_end, PULocationID, count(*) AS num_trips
FROM c GROUP BY PULocationID, sid
