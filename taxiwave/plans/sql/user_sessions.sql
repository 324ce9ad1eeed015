WITH a AS (SELECT user_id, ts AS t FROM events WHERE ts IS NOT NULL),
b AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS opens
  FROM a
),
c AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM b
)
SELECT user_id, min(t) AS window_start, max(t) + INTERVAL 30 MINUTE AS window_end, count(*) AS num_events
FROM c GROUP BY user_id, sid
