WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset" FROM ride_topic
  UNION
  SELECT DISTINCT topic, "partition", "offset" FROM green_topic
),
commits AS (SELECT DISTINCT * FROM offset_commits),
resume AS (
  SELECT checkpoint, topic, "partition",
         arg_max(next_offset, (batch_id, committed_at, next_offset)) AS next_offset
  FROM commits GROUP BY 1, 2, 3
),
starts AS (
  SELECT j.checkpoint, j.topic, p."partition", coalesce(r.next_offset, 0) AS start_offset
  FROM (SELECT DISTINCT checkpoint, topic FROM commits) j
  JOIN (SELECT DISTINCT topic, "partition" FROM recs) p USING (topic)
  LEFT JOIN resume r ON r.checkpoint = j.checkpoint AND r.topic = j.topic AND r."partition" = p."partition"
)
SELECT s.checkpoint, s.topic, s."partition", CAST(s.start_offset AS BIGINT) AS start_offset,
       (SELECT count(*) FROM recs x WHERE x.topic = s.topic AND x."partition" = s."partition"
                                      AND x."offset" >= s.start_offset) AS pending
FROM starts s
