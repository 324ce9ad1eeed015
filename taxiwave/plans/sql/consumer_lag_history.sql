WITH commits AS (
  SELECT DISTINCT ON (checkpoint, batch_id, topic, "partition") * FROM offset_commits ORDER BY committed_at, next_offset
),
records AS (
  SELECT topic, "partition", "offset", "timestamp" FROM ride_topic
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM green_topic
),
ends AS (
  SELECT c.checkpoint, c.batch_id, c.topic, c."partition", c.committed_at, c.next_offset, coalesce(max(r."offset") + 1, 0) AS end_offset
  FROM commits c LEFT JOIN records r
    ON r.topic = c.topic AND r."partition" = c."partition" AND r."timestamp" <= c.committed_at
  GROUP BY ALL
)
SELECT checkpoint, batch_id, topic, "partition", committed_at, end_offset, greatest(end_offset - next_offset, 0) AS lag FROM ends
